"""Payment reports recomputed in plain Python from the same payment rows."""

import os
from collections import defaultdict
from decimal import Decimal

import pytest

from payledger.functions.parse import amount
from payledger.operators import validate
from payledger.plans import material, reports
from payledger.sources.tables import pages as read_pages


@pytest.fixture(scope="module")
def odd(spark, data_dir):
    root = os.path.join(data_dir, "odd")
    return root, [r.asDict() for r in reports.current_payments(spark, root).collect()]


def _strip(v):
    return None if v is None else v.strip()


def _dec(v):
    return None if v is None else Decimal(v).normalize()


def _sum(values):
    present = [v for v in values if v is not None]
    return sum(present, Decimal(0)) if present else None


def _rows(df):
    return sorted((tuple(_dec(x) if isinstance(x, Decimal) else x for x in r) for r in df.collect()), key=repr)


def _totals(payments, by_block):
    groups = defaultdict(list)
    for p in payments:
        jcn = _strip(p["jcn"])
        if jcn is None:
            continue
        key = (_strip(p["block_name"]), jcn.upper()) if by_block else (jcn.upper(),)
        groups[key].append(p)
    return {k: (len(v), _sum(p["credit_amt_due"] for p in v), _sum(p["credit_amt_actual"] for p in v),
                len({p["fto_no"] for p in v if p["fto_no"] is not None})) for k, v in groups.items()}


def test_worker_payment_totals(spark, odd):
    root, payments = odd
    want = sorted(((k[0], n, _dec(due), _dec(cred), orders) for k, (n, due, cred, orders)
                   in _totals(payments, False).items()), key=repr)
    assert _rows(reports.worker_payment_totals_job(spark, root)) == want


def test_top_workers_by_block(spark, odd):
    root, payments = odd
    totals = _totals(payments, True)
    want = []
    for (block, jcn), (_, _, cred, _) in totals.items():
        peers = [c for (b, _), (_, _, c, _) in totals.items() if b == block]
        if cred is None:
            rank = 1 + sum(1 for c in peers if c is not None)
        else:
            rank = 1 + sum(1 for c in peers if c is not None and c > cred)
        if rank <= 10:
            want.append((block, jcn, _dec(cred), rank))
    assert _rows(reports.top_workers_by_block_job(spark, root)) == sorted(want, key=repr)


def test_rejections_by_reason(spark, odd):
    root, payments = odd
    groups = defaultdict(list)
    for p in payments:
        if p["status"] is not None and p["status"].lower() == "rejected":
            groups[(_strip(p["block_name"]), p["rejection_reason"])].append(p["credit_amt_due"])
    want = sorted(((b, r, len(v), _dec(_sum(v))) for (b, r), v in groups.items()), key=repr)
    assert _rows(reports.rejections_by_reason_job(spark, root)) == want


def test_bank_rejection_rates(spark, odd):
    root, payments = odd
    groups = defaultdict(lambda: [0, 0])
    for p in payments:
        status = (p["status"] or "").lower()
        ifsc = _strip(p["ifsc_code"])
        if ifsc is None or status not in ("processed", "rejected"):
            continue
        groups[ifsc][0] += 1
        groups[ifsc][1] += status == "rejected"
    want = sorted(((k, d, r, r / d) for k, (d, r) in groups.items()), key=repr)
    assert _rows(reports.bank_rejection_rates_job(spark, root)) == want


def test_ifsc_bank_conflicts(spark, data_dir):
    root = os.path.join(data_dir, "odd")
    rows = reports.all_status_payments(read_pages(spark, root)).select("ifsc_code", "bank_code").collect()
    codes, counts = defaultdict(set), defaultdict(int)
    for r in rows:
        counts[r.ifsc_code] += 1
        if r.bank_code is not None:
            codes[r.ifsc_code].add(r.bank_code)
    want = sorted(((k, sorted(v), counts[k]) for k, v in codes.items() if len(v) >= 2), key=repr)
    got = sorted(((r.ifsc_code, list(r.bank_codes), r.rows) for r in reports.ifsc_bank_conflicts_job(spark, root).collect()),
                 key=repr)
    assert got == want


def test_vendor_payment_totals(spark, data_dir):
    root = os.path.join(data_dir, "odd")
    pages = read_pages(spark, root)
    kept = validate.validate_material(material.raw_material_rows(material.current_material_pages(pages)))
    kept = kept.where("reason is null").select("vendor_id", "vendor_name", amount("credit_amt_due").alias("due"))
    groups = defaultdict(list)
    for r in kept.collect():
        groups[_strip(r.vendor_id)].append(r)
    want = sorted(((k, sorted({_strip(r.vendor_name) for r in v if r.vendor_name is not None}), len(v),
                    _dec(_sum(r.due for r in v))) for k, v in groups.items()), key=repr)
    got = sorted(((r.vendor_id, list(r.vendor_names), r.payments, _dec(r.due))
                  for r in material.vendor_payment_totals_job(spark, root).collect()), key=repr)
    assert got == want
