import os

from tablecraft.plans.telemetry import VEHICLE_FEEDS, melt_stored_files, melt_telemetry, run_telemetry_melt


def _brute_force(folder, feeds, row_time_col="time_stamp"):
    out = []
    for name in sorted(os.listdir(folder)):
        path = os.path.join(folder, name)
        feed = None
        for f in feeds:
            if f.upper() in path.upper():
                feed = f
        stem = name[: name.rindex(".")]
        parts = stem.split(f"_{feed}_")
        lines = [ln for ln in open(path).read().splitlines() if ln != ""]
        header = [h.strip() for h in lines[0].split(",")]
        if "" in header:
            header = header[: header.index("")]
        for line in lines[1:]:
            cells = line.split(",")
            rt = cells[header.index(row_time_col)].strip() if row_time_col in header else None
            for i, h in enumerate(header):
                v = cells[i] if i < len(cells) else None
                out.append((parts[0].strip(), feed, parts[-1].strip(), rt, h,
                            "null" if v is None or v.strip() == "" else v))
    return sorted(out, key=str)


def test_melt_matches_brute_force(spark, tmp_path):
    folder = tmp_path / "wide"
    folder.mkdir()
    # Small hand-made telemetry files: reordered headers, a trailing comma, blank and short rows.
    (folder / "VIN1_Trip-Detail_20240101.csv").write_text(
        "time_stamp,speed,rpm,\n2024-01-01T00:00:00Z,55, 2000,\n2024-01-01T00:00:01Z,,2100,\n")
    (folder / "VIN1_trip-detail_RVD_20240102.csv").write_text(
        "rpm ,time_stamp,fuel\n1900,2024-01-02T00:00:00Z, 12.5 \n1800,2024-01-02T00:00:01Z\n")
    (folder / "VIN2_RVD_20240103.csv").write_text("time_stamp,temp\n")
    got = melt_telemetry(spark, str(folder), ["Trip-Detail", "RVD"])
    assert sorted([tuple(r) for r in got.collect()], key=str) == _brute_force(str(folder), ["Trip-Detail", "RVD"])
    assert got.filter("feed = 'RVD' AND vehicle = 'VIN1_trip-detail'").count() == 6


def test_melt_with_files_split_across_tasks(spark, tmp_path):
    folder = tmp_path / "split"
    folder.mkdir()
    # Made-up telemetry: one long file that splits into many blocks and small files packed together.
    long_lines = ["time_stamp,speed,rpm"] + [f"2024-01-01T00:{i // 60:02d}:{i % 60:02d}Z,{i},{i * 2}" for i in range(3000)]
    (folder / "VIN9_RVD_20240101.csv").write_text("\n".join(long_lines) + "\n")
    for k in range(5):
        (folder / f"VIN{k}_Trip-Detail_2024010{k}.csv").write_text(f"rpm,time_stamp\n{k},t{k}\n")
    before = {k: spark.conf.get(k) for k in ("spark.sql.files.maxPartitionBytes", "spark.sql.files.openCostInBytes")}
    try:
        spark.conf.set("spark.sql.files.maxPartitionBytes", "1024")
        spark.conf.set("spark.sql.files.openCostInBytes", "1")
        got = melt_telemetry(spark, str(folder), ["Trip-Detail", "RVD"])
        rows = sorted([tuple(r) for r in got.collect()], key=str)
    finally:
        for k, v in before.items():
            spark.conf.set(k, v)
    assert rows == _brute_force(str(folder), ["Trip-Detail", "RVD"])
    assert len(rows) == 3000 * 3 + 5 * 2


def test_quoted_and_short_lines(spark, tmp_path):
    # Made-up telemetry: quoted commas and quotes, a line that ends before the row time, a header in the middle.
    (tmp_path / "V1_RVD_1.csv").write_text(
        'note,"speed, kmh",time_stamp\n"a, ""b""",5,t1\n,"",t2\nonly\nnote,"speed, kmh",time_stamp\n"x" y,"6",t3\n')
    got = {(r.row_time, r.attribute): r.value for r in melt_telemetry(spark, str(tmp_path), ["RVD"]).collect()}
    assert got == {("t1", "note"): 'a, "b"', ("t1", "speed, kmh"): "5", ("t1", "time_stamp"): "t1",
                   ("t2", "note"): "null", ("t2", "speed, kmh"): "null", ("t2", "time_stamp"): "t2",
                   (None, "note"): "only", (None, "speed, kmh"): "null", (None, "time_stamp"): "null",
                   ("t3", "note"): '"x" y', ("t3", "speed, kmh"): "6", ("t3", "time_stamp"): "t3"}


def test_stored_files_match_brute_force_and_the_same_files_on_disk(spark, mid_dir, tmp_path):
    files = spark.read.parquet(f"{mid_dir}/telemetry_files.parquet").collect()
    for file in files:
        (tmp_path / file.path.rsplit("/", 1)[-1]).write_text(file.content)
    found = sorted([tuple(r) for r in run_telemetry_melt(spark, mid_dir).collect()], key=str)
    assert len(list(tmp_path.iterdir())) == len(files)
    assert found == _brute_force(str(tmp_path), VEHICLE_FEEDS)
    assert found == sorted([tuple(r) for r in melt_telemetry(spark, str(tmp_path), VEHICLE_FEEDS).collect()], key=str)


def test_stored_files_without_data(spark):
    files = spark.createDataFrame([("a/V1_RVD_1.csv", None), ("a/V2_RVD_1.csv", ""), ("a/V3_RVD_1.csv", "time_stamp,x\n"),
                                   ("a/V4_rvd_1.csv", "x,time_stamp\r\n5,t\r\n")], "path string, content string")
    rows = [(r.vehicle, r.row_time, r.attribute, r.value) for r in melt_stored_files(files, VEHICLE_FEEDS).collect()]
    assert sorted(r[2:] for r in rows) == [("time_stamp", "t"), ("x", "5")]


def test_headers_are_parsed_once_for_each_file(spark, tmp_path):
    (tmp_path / "V1_RVD_1.csv").write_text("time_stamp,speed\n1,2\n")
    plan = melt_telemetry(spark, str(tmp_path), ["RVD"])._jdf.queryExecution().optimizedPlan().toString()
    above_join = plan[:plan.index("Join")]
    assert "attrs" in above_join and "split(header" not in above_join and "regexp_extract_all(concat(,, header" not in above_join
