"""Delimited export round trip, the record audit, landing normalisers and extracts."""

import datetime as dt
import os
import random
import tempfile

import pytest
from pyspark.sql import functions as F

from kestrel.sources import delimited, extract, lake, text_blocks, typed_load, validation


def _folder():
    return tempfile.mkdtemp(prefix="kestrel-files-")


def test_delimited_round_trip(spark):
    rows = [(1, 1, "plain text  "), (1, 2, 'has § separator'), (2, 1, 'a "quote"'), (2, 2, "two\nlines"),
            (3, 1, "carriage\rreturn"), (3, 2, ""), (4, 1, None), (4, 2, " ")]
    schema = "evento_id long, seq_detalhe int, descricao string"
    df = spark.createDataFrame(rows, schema)
    path = os.path.join(_folder(), "export")
    delimited.delimited_export(df, ["evento_id", "seq_detalhe", "descricao"], path)
    back = delimited.read_delimited(spark, path, schema)
    assert sorted(back.collect()) == sorted(df.collect())
    recs = {(r.evento_id, r.seq_detalhe): r.record for r in delimited.delimited_records(
        df, ["evento_id", "seq_detalhe", "descricao"], keep=["evento_id", "seq_detalhe"]).collect()}
    assert recs[(3, 2)] == '3§2§""' and recs[(4, 1)] == "4§1§" and recs[(2, 1)] == '2§1§"a ""quote"""'


def test_csv_audit_quoted_breaks_short_long_and_unclosed(spark):
    text = "\n".join([
        '1§a§b',             # line 1 ok
        '2§"x\ny"§c',        # lines 2-3, quoted newline, ok
        '3§short',           # line 4: 2 fields
        '4§a§b§c',           # line 5: 4 fields
        '5§"q§q"§z',         # line 6: quoted separator, ok
        '6§"open§',          # line 7.. unclosed to the end
        'tail',              # line 8
    ]) + "\n"
    folder = _folder()
    with open(os.path.join(folder, "part-0.txt"), "w", encoding="utf-8") as fh:
        fh.write(text)
    bad = {(r.last_line, r.fields, r.unclosed) for r in delimited.csv_width_audit(spark, folder, 3).collect()}
    assert bad == {(4, 2, False), (5, 4, False), (8, 2, True)}
    s = delimited.csv_audit_summary(spark, folder, 3).collect()[0]
    assert (s.lines, s.records, s.broken) == (8, 6, 3)


def test_sanitize_columns_folds_and_rejects_collisions(spark):
    df = spark.createDataFrame([(1, 2, 3)], ["Número Ação", "preço (R$)", "ok_col"])
    assert lake.sanitize_columns(df).columns == ["Numero_Acao", "preco_R", "ok_col"]
    with pytest.raises(ValueError):
        lake.sanitize_columns(spark.createDataFrame([(1, 2)], ["ação", "acao"]))


def test_normalize_batch_keeps_existing_op_and_drops_lock(spark):
    df = spark.createDataFrame([(1, "u", bytearray(b"x"), None), (2, "U", bytearray(b"\xff"), "2021-05-02")],
                               "id smallint, Op string, lock binary, dt_inclusao string")
    out = lake.normalize_batch(df.withColumn("blob", F.col("lock")))
    assert "lock" not in out.columns and "op" not in out.columns
    assert dict(out.dtypes)["id"] == "int" and dict(out.dtypes)["blob"] == "string"
    rows = sorted(out.collect())
    assert [(r.Op, r.ano, r.mes, r.blob) for r in rows] == [("u", None, None, "x"), ("U", 2021, 5, None)]


def test_lake_ingest_is_idempotent(spark):
    folder = _folder()
    batch = os.path.join(folder, "landing", "t.parquet")
    spark.createDataFrame([(1, None), (1, None)], "id long, data_exportacao timestamp_ntz").write.parquet(batch)
    lake_root, log = os.path.join(folder, "lake"), os.path.join(folder, "log")
    assert lake.ingest_batch(spark, batch, lake_root, "db", "T", log)
    assert not lake.ingest_batch(spark, batch, lake_root, "db", "T", log)
    back = spark.read.parquet(lake.lake_path(lake_root, "db", "T"))
    assert back.count() == 2 and back.filter(F.col("ano").isNull() & (F.col("op") == "I")).count() == 2


def test_extract_rejects_unknown_format(spark):
    df = spark.createDataFrame([(1,)], "id long")
    with pytest.raises(ValueError):
        extract.table_extract(df, None, "U", "2023-01-01 00:00:00", ["id"], os.path.join(_folder(), "x"), fmt="xml")


def test_extract_tags(spark):
    df = spark.createDataFrame([(2,), (1,)], "id long")
    assert extract.tag_change(df, "-", None).columns == ["id"]
    assert extract.tag_change(df, "I", None).columns == ["id", "op"]
    assert extract.tag_change(df, "U", "2023-01-01 00:00:00").columns == ["id", "op", "data_exportacao"]


def test_stream_ingest_restarts_without_duplicates(spark):
    from kestrel.streaming.ingest import stream_ingest
    folder = _folder()
    landing, lake_dir, checkpoint = (os.path.join(folder, n) for n in ("landing", "lake", "checkpoint"))
    schema = "evento_id long, data_exportacao timestamp_ntz"
    first = spark.createDataFrame([(1, None), (1, None), (2, None)], schema)
    first.write.mode("append").parquet(landing)
    stream_ingest(spark, landing, lake_dir, checkpoint, first.schema)
    spark.createDataFrame([(3, None)], schema).write.mode("append").parquet(landing)
    stream_ingest(spark, landing, lake_dir, checkpoint, first.schema)
    stream_ingest(spark, landing, lake_dir, checkpoint, first.schema)
    back = spark.read.parquet(lake_dir)
    assert sorted(r.evento_id for r in back.collect()) == [1, 1, 2, 3]
    assert back.filter(F.col("op") == "I").count() == 4


def test_extract_as_delimited_text(spark):
    df = spark.createDataFrame([(2, "b;x", "2022-01-02 03:04:05.678")], "id long, txt string, ts string") \
        .withColumn("ts", F.col("ts").cast("timestamp_ntz"))
    path = os.path.join(_folder(), "csv")
    extract.table_extract(df, None, "I", None, ["id"], path, fmt="csv")
    text = "\n".join(r.value for r in spark.read.text(path).collect())
    assert "id§txt§ts§op" in text and "2§b;x§2022-01-02 03:04:05§I" in text


def test_folder_routed_landing_and_single_file_extract(spark):
    import glob
    folder = _folder()
    landing = os.path.join(folder, "landing", "prefix")
    for db, table in (("dba", "Sinistro"), ("dbb", "Evento")):
        spark.createDataFrame([(1, None)], "id long, data_exportacao timestamp_ntz").write.parquet(
            os.path.join(landing, db, "dbo", table))
    lake_root, log = os.path.join(folder, "lake"), os.path.join(folder, "log")
    assert sorted(lake.lake_ingest_folder(spark, landing, lake_root, log)) == [("dba", "Sinistro"), ("dbb", "Evento")]
    assert lake.lake_ingest_folder(spark, landing, lake_root, log) == []
    assert spark.read.parquet(lake.lake_path(lake_root, "dba", "Sinistro")).count() == 1
    out = os.path.join(folder, "one")
    extract.table_extract(spark.range(50).withColumnRenamed("id", "k"), None, "-", None, ["k"], out, single_file=True)
    assert len(glob.glob(os.path.join(out, "part-*"))) == 1


def test_date_text(spark):
    from kestrel.functions.columns import format_date_text, parse_date_text
    df = spark.createDataFrame([("31.01.2022",), ("bad",)], "t string")
    rows = df.select(format_date_text(parse_date_text("t")).alias("x")).collect()
    assert [r.x for r in rows] == ["2022-01-31 00:00:00", None]


def test_parts_of_one_text_are_audited_together(spark):
    folder = _folder()
    for name, text in (("part-0", 'a§b§c\na§"x\n'), ("part-1", 'y"§c\na§b\n')):
        with open(os.path.join(folder, name), "w", encoding="utf-8") as part:
            part.write(text)
    bad = [(r.last_line, r.fields, r.unclosed) for r in delimited.csv_width_audit(spark, folder, 3, one_text=True).collect()]
    assert bad == [(4, 2, False)]
    assert tuple(delimited.csv_audit_summary(spark, folder, 3, one_text=True).collect()[0]) == (4, 3, 1)


def test_files_of_a_month_do_not_grow_with_tasks(spark):
    folder = os.path.join(_folder(), "lake")
    rows = spark.range(0, 5000, 1, 40).selectExpr("id", "2022 as ano", "cast(id % 2 as int) as mes")
    lake.partitioned_append(rows, folder, files_per_month=3)
    back = spark.read.parquet(folder)
    files = back.select("mes", F.input_file_name().alias("file")).distinct().groupBy("mes").count().collect()
    assert back.count() == 5000 and len(files) == 2 and all(r["count"] <= 3 for r in files)


def test_null_dates_become_the_sentinel(spark):
    rows = spark.createDataFrame([(1, dt.date(2022, 1, 2)), (2, None)], "id int, Due date")
    assert [r.Due for r in lake.fill_sentinel_date(rows, ["due", "absent"]).orderBy("id").collect()] == [dt.date(2022, 1, 2), dt.date(1900, 1, 1)]


def test_records_are_rebuilt_across_many_blocks(spark):
    folder, rng, texts = _folder(), random.Random(5), {}
    for name in ("a.txt", "b.txt", "c.txt"):
        texts[name] = "".join(rng.choice(['§', '"', "\n", "\n", "é", "xy", ""]) for _ in range(3000)) + "end\n"
        with open(os.path.join(folder, name), "w", encoding="utf-8") as fh:
            fh.write(texts[name])

    def parsed(text):
        """Last line, fields and whether a quote is open, record by record, character by character."""
        line, fields, is_open = 1, 1, False
        for at, c in enumerate(text):
            is_open ^= c == '"'
            fields += c == "§" and not is_open
            if c == "\n":
                last = at == len(text) - 1
                if not is_open or last:
                    yield line, fields, is_open
                    fields = 1
                line += 1

    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "300")
    try:
        found = text_blocks.text_records(spark, folder, "§").collect()
        whole = text_blocks.text_records(spark, folder, "§", one_text=True).collect()
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", before)
    for name, text in texts.items():
        assert sorted((r.last_line, r.fields, r.unclosed) for r in found if r.file.endswith(name)) == list(parsed(text))
    assert sorted((r.last_line, r.fields, r.unclosed) for r in whole) == list(parsed("".join(texts.values())))


def test_an_unclosed_record_of_the_right_width_is_broken_but_not_listed(spark):
    folder = _folder()
    with open(os.path.join(folder, "part"), "w", encoding="utf-8") as fh:
        fh.write('a§b§c\na§b§"c\nd\n')
    assert delimited.csv_width_audit(spark, folder, 3).collect() == []
    assert tuple(delimited.csv_audit_summary(spark, folder, 3).collect()[0]) == (3, 2, 1)


def test_typed_load_reports_what_does_not_convert(spark):
    mapping = typed_load.read_mapping("""[
        {"source": "a", "target": "id", "type": "bigint"}, {"source": "b", "target": "valor", "type": "decimal(18,2)"},
        {"source": "c", "target": "quando", "type": "timestamp_ntz"}, {"source": "d", "target": "nome", "type": "string"}]""")
    landed = spark.createDataFrame([
        ("1", " 10.005 ", "2021-02-28 10:00:00.5", " x "), ("1A", "10,00", "2021-02-30 10:00:00", ""), (" ", "", None, None),
        ("99999999999999999999", "1e5", "2021", "y")], "a string, b string, c string, d string")
    path = os.path.join(_folder(), "rejects")
    found = [tuple(map(str, r)) for r in typed_load.typed_load(landed.coalesce(1), mapping, path).collect()]
    assert found == [
        ("1", "10.01", "2021-02-28 10:00:00.500000", " x ", "[]"), ("None", "None", "None", "", "['id', 'valor', 'quando']"),
        ("None", "None", "None", "None", "[]"), ("None", "None", "None", "y", "['id', 'valor', 'quando']")]
    rejects = spark.read.parquet(path).collect()
    assert len(rejects) == 6 and {(r.column, r.landed) for r in rejects} >= {("valor", "10,00"), ("quando", "2021")}


def test_copies_are_compared_by_distinct_keys(spark):
    source = spark.createDataFrame([(1, "a"), (1, "b"), (2, "a"), (None, "x")], "k long, v string")
    path = os.path.join(_folder(), "report")
    found = validation.validate_copies({"t": source, "u": source.limit(0)}, {"t": source.filter("k = 1"), "u": source.limit(0)},
                                       {"t": ["k"], "u": ["k", "v"]}, path)
    assert sorted(map(tuple, found.collect())) == [("t", 3, 1, 2, False), ("u", 0, 0, 0, True)]
    assert sorted(r[0] for r in spark.read.text(path).collect()) == ["t§3§1§2§false", "u§0§0§0§true"]
