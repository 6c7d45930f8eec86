from tablecraft.plans import card_feeds, securities
from tests.oracle import assert_matches_sql


def test_fifty_columns_equal_the_sql(spark, mid_dir):
    found = card_feeds.run_unify_card_feeds(spark, mid_dir)
    assert found.columns == card_feeds.LAYOUT and len(found.columns) == 50
    assert_matches_sql(found, mid_dir, card_feeds.UNIFY_CARD_FEEDS_SQL)


def test_repeated_lookup_keys_do_not_multiply_transactions(spark, odd_dir):
    records, references = (spark.read.parquet(f"{odd_dir}/{t}.parquet") for t in ("transaction_records", "security_records"))
    is_lookup = ~records.record_type.isin("card_transactions", "corp_transactions")
    once = card_feeds.unify_card_feeds(records, references)
    twice = card_feeds.unify_card_feeds(records.unionAll(records.where(is_lookup)), references.unionAll(references))
    assert once.count() > 0 and once.exceptAll(twice).isEmpty() and twice.exceptAll(once).isEmpty()


def test_card_accounts(spark, mid_dir):
    assert_matches_sql(securities.run_card_accounts(spark, mid_dir), mid_dir, securities.CARD_ACCOUNTS_SQL)
