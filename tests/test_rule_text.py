from tablecraft.plans import rule_text
from tablecraft.plans.rule_text import render_rules


def _brute(rules, clauses, conds, tokens, params, values, rev, start, end):
    kinds = {"F": ["feature", "feature_set"], "M": ["model", "model_set"],
             "MF": ["feature", "feature_set", "model", "model_set"]}
    order = ["feature", "feature_set", "model", "model_set"]
    out = {}
    for (rule_id,) in rules:
        if rev not in (0, 1, 2):
            out[rule_id] = None
            continue
        texts = []
        for _, clause_id, _no in sorted([c for c in clauses if c[0] == rule_id], key=lambda c: c[2]):
            lines = [c for c in conds if c[0] == clause_id and not (c[4] and c[5] == "P")]
            lines.sort(key=lambda c: (not c[4], c[3], c[2]))
            text = ""
            for i, (_cl, cid, _n, neg, own, typ) in enumerate(lines):
                prefix = "O/ " if own else ("" if i == 0 else "& ") + ("N/ " if neg else "W/ ")
                if typ == "P":
                    bodies = []
                    for pc, code, obs, op in sorted([p for p in params if p[0] == cid], key=lambda p: p[1]):
                        vs = [v for _, _, v in sorted([v for v in values if v[0] == cid], key=lambda v: v[1])]
                        code = ("*" if obs else "") + code
                        opt = " , " if op == "OR" else f" {op} "
                        if len(vs) == 1:
                            b = f"{code} {opt} {vs[0]}"
                        elif len(vs) == 2 and op == "OR":
                            b = f"{code} = {opt.join(vs)} "
                        elif len(vs) == 2:
                            b = f"{code} {opt.join(vs)} "
                        elif len(vs) >= 3:
                            b = f"{code} = {opt.join(vs)} "
                        else:
                            b = code
                        bodies.append(b + ("\n" if neg and len(vs) >= 2 else ""))
                    body = "\n".join(bodies)
                else:
                    toks = sorted([t for t in tokens if t[0] == cid and t[1] in kinds[typ]],
                                  key=lambda t: (order.index(t[1]), t[2]))
                    body = ",".join(("*" if t[3] else "") + t[2] for t in toks)
                text += prefix + body + "\n"
            texts.append(text)
        full = " OR \n".join(texts)
        out[rule_id] = full[start - 1:end]
    return out


def test_rule_text_matches_hand_rendering(spark):
    # A small made-up rule base covering every condition type and operator shape.
    rules = [(1,), (2,), (3,)]
    clauses = [(1, 10, 2), (1, 11, 1), (2, 20, 1)]
    conds = [(10, 100, 1, False, True, "F"), (10, 101, 2, True, False, "M"), (10, 102, 3, False, False, "P"),
             (10, 103, 4, True, False, "P"), (11, 110, 1, False, False, "MF"), (11, 111, 2, False, True, "P"),
             (20, 200, 5, False, False, "P"), (20, 201, 1, True, False, "P")]
    tokens = [(100, "feature", "b", False), (100, "feature_set", "a", True), (100, "model", "zz", False),
              (101, "model", "m1", True), (101, "model_set", "ms", False), (110, "model_set", "x", False),
              (110, "feature", "y", True)]
    params = [(102, "AGE", False, ">="), (103, "ZIP", True, "OR"), (200, "AMT", False, "THRU"),
              (201, "DAY", False, "=")]
    values = [(102, 1, "18"), (103, 1, "1"), (103, 2, "2"), (200, 1, "5"), (200, 2, "9"),
              (201, 1, "a"), (201, 2, "b"), (201, 3, "c")]
    dfs = [spark.createDataFrame(rules, "rule_id long"),
           spark.createDataFrame(clauses, "rule_id long, clause_id long, clause_no int"),
           spark.createDataFrame(conds, "clause_id long, cond_id long, cond_no int, negated boolean, owning boolean, "
                                        "cond_type string"),
           spark.createDataFrame(tokens, "cond_id long, kind string, token string, obsolete boolean"),
           spark.createDataFrame(params, "cond_id long, code string, obsolete boolean, operator string"),
           spark.createDataFrame(values, "cond_id long, value_order int, value string")]
    for rev, start, end in [(1, 1, 4000), (0, 5, 30), (7, 1, 10)]:
        got = {r.rule_id: r.rule_text for r in render_rules(*dfs, rev, start, end).collect()}
        assert got == _brute(rules, clauses, conds, tokens, params, values, rev, start, end)


def test_rules_of_a_record_table(spark):
    # Made-up records: two rules with a clause each, and one without.
    columns = ("record_id long, record_type string, parent_id long, revision_level int, clause_no int, condition_no int, owning int, "
               "negated int, condition_type string, token_source string, token string, obsolete int, parameter string, "
               "operator string, expected array<string>")
    none = {c.split()[0]: None for c in columns.split(", ")}
    rows = [dict(record_id=1, record_type="rules", revision_level=1), dict(record_id=2, record_type="rules"),
            dict(record_id=3, record_type="rules", revision_level=7), dict(record_id=4, record_type="rules", revision_level=0),
            dict(record_id=10, record_type="rule_clauses", parent_id=1, clause_no=1),
            dict(record_id=11, record_type="rule_clauses", parent_id=2, clause_no=1),
            dict(record_id=20, record_type="rule_conditions", parent_id=10, condition_no=1, owning=0, negated=0, condition_type="F"),
            dict(record_id=21, record_type="rule_conditions", parent_id=11, condition_no=1, owning=0, negated=1, condition_type="P"),
            dict(record_id=30, record_type="rule_tokens", parent_id=20, token_source="feature", token="AB", obsolete=1),
            dict(record_id=31, record_type="rule_parameters", parent_id=21, obsolete=0, parameter="SIZE", operator="<=", expected=["5"])]
    records = spark.createDataFrame([tuple((none | row).values()) for row in rows], columns)
    found = rule_text.render_rules(**rule_text.rule_tables(records), rev_level="revision_level").collect()
    assert {r.rule_id: r.rule_text for r in found} == {1: "W/ *AB\n", 2: "N/ SIZE  <=  5\n", 3: None, 4: ""}
