import datetime

from pyspark.sql import functions as F

from payledger.operators import ledger, queue as queue_ops

T0 = datetime.datetime(2021, 1, 1)
T1 = datetime.datetime(2021, 1, 2)


def _q(spark, rows):
    return spark.createDataFrame(rows, "fto_no string, done int, fto_type string")


def test_update_type_mark_done_and_enqueue(spark):
    queue = _q(spark, [("A", 0, None), ("A", 0, None), (" B", 0, "Wage"), ("C", None, None), ("D", 1, "Wage")])
    overview = spark.createDataFrame(
        [(1, T0, "A", "Wage"), (2, T1, "A", "Material"), (3, T1, "C", "material"), (4, T0, "B", "Material")],
        "page_id long, fetched_at timestamp, fto_no string, fto_type string")
    typed = queue_ops.update_fto_type(queue, overview)
    assert sorted(typed.collect()) == sorted([("A", 0, "Material"), ("A", 0, "Material"), (" B", 0, "Wage"),
                                              ("C", None, "material"), ("D", 1, "Wage")])
    loaded = spark.createDataFrame([("C",)], "fto_no string")
    done = queue_ops.mark_done(typed, loaded)
    assert sorted(done.collect()) == sorted([("A", 1, "Material"), ("A", 1, "Material"), (" B", 0, "Wage"),
                                             ("C", 1, "material"), ("D", 1, "Wage")])
    assert sorted(queue_ops.mark_done(done, loaded).collect()) == sorted(done.collect())
    found = spark.createDataFrame([("B",), ("A",), ("E",), ("E",), (None,)], "fto_no string")
    once = queue_ops.enqueue(queue, found)
    assert sorted(once.where(F.col("done") == 0).select("fto_no").collect()) == sorted(
        [("A",), ("A",), (" B",), ("B",), ("E",)])
    assert once.count() == queue_ops.enqueue(once, found).count() == 7


def test_progress(spark):
    queue = _q(spark, [("A", 1, None), ("A", 0, None), ("B", 0, None), ("C", None, None), ("C", None, None)])
    row = queue_ops.progress(queue).first()
    assert (row.total, row.done, row.pending, row.unknown) == (3, 1, 1, 1)
    assert abs(row.share_done - 1 / 3) < 1e-12
    empty = queue_ops.progress(_q(spark, [])).first()
    assert empty.total == 0 and empty.share_done is None


def _rows(spark, rows):
    return spark.createDataFrame(rows, "ifsc_code string, bank_code string, fetched_at timestamp, page_id long, row_idx int")


def test_insert_if_absent_keeps_old_rows_and_first_new_row(spark):
    spec = ledger.MAIN_TABLES[0]
    target = ledger.first_per_key(_rows(spark, [("I1", "B1", T0, 1, 1)]), spec.keys, spec.values)
    batch = _rows(spark, [("I1", "B9", T1, 2, 1), ("I2", "B7", T1, 3, 2), ("I2", "B5", T1, 3, 1),
                          (None, "B0", T0, 1, 1)])
    once = ledger.insert_if_absent(target, batch, spec.keys, spec.values)
    assert sorted((r.ifsc_code, r.bank_code) for r in once.collect()) == [("I1", "B1"), ("I2", "B5")]
    twice = ledger.insert_if_absent(once, batch, spec.keys, spec.values)
    assert sorted(twice.collect()) == sorted(once.collect())


def test_split_ledger_prints_null_parts_empty(spark):
    rows = spark.createDataFrame(
        [("R1", "I1", "B1", "W1", "F1", None, "J1", None, "H1", T0, 1, 5),
         ("R1", "I1", "B2", "W1", "F2", "BL", "J1", None, "H2", T1, 2, 5)],
        "transact_ref_no string, ifsc_code string, bank_code string, wage_list_no string, fto_no string, "
        "block_name string, jcn string, acc_no string, prmry_acc_holder_name string, fetched_at timestamp, "
        "page_id long, row_idx int")
    got = sorted(tuple(r) for r in ledger.split_ledger(rows).collect())
    assert got == sorted([("banks", "I1", "B1"), ("wage_lists", "W1", "F1|"), ("accounts", "J1||I1", "H1"),
                          ("transactions", "R1", "1|5"), ("transactions", "R1", "2|5")])
