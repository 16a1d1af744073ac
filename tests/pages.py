"""Small invented portal pages for tests (all names and numbers are made up)."""

from __future__ import annotations

STATUS_URL = "https://mis.portal.example/payorders/fto/fto_status_dtl.aspx?fto_no={fto}&fin_year=2020-2021&state_code=33"
DETAIL_URL = ("https://mis.portal.example/payorders/FTO/fto_trasction_dtl.aspx?page=p&mode=b&flg={flg}"
              "&block_code=3316016&block_name=UMO&fin_year=2020-2021&fto_no={fto}&source=national&Digest={digest}")

HEADER = ("<table class='hdr'><tr><td><table><tr><td><img src='logo.gif'> Portal</td></tr></table></td>"
          "<td>Tracking</td></tr></table><table><tr><td><b>Details</b></td></tr></table>")

OVERVIEW_LABELS = ("State", "District", "Block", "FTO Type", "FTO No", "Payment Mode",
                   "Sign 1", "Sign 2", "Sent", "Ack", "Processed", "Partial")


def overview_table(values) -> str:
    rows = "".join(f"<tr><td>{label} :</td><td> {value} </td></tr>"
                   for label, value in zip(OVERVIEW_LABELS, values))
    return f"<table id='ov'><tbody>{rows}</tbody></table>"


def wage_table(rows) -> str:
    head = "<tr>" + "".join(f"<th>h{i}</th>" for i in range(16)) + "</tr>"
    body = "".join("<tr>" + "".join(f"<td>{c}</td>" for c in r) + "</tr>" for r in rows)
    return f"<table id='txn'><tbody>{head}{body}</tbody></table>"


def status_page(values, rows) -> str:
    return f"<html><body><form>{HEADER}{overview_table(values)}{wage_table(rows)}</form></body></html>"


def overview_values(fto: str, fto_type: str = "Wage") -> list[str]:
    return ["vanagiri", "koranda", "UMO", fto_type, fto, "e-FMS", "--", "--", "--", "--", "--", "--"]


def wage_row(ref: str, date: str = "05/04/2020", block: str = "UMO", status: str = "PROCESSED",
             reason: str = "", amount: str = "1,140.50") -> list[str]:
    return [block, "CH-16-016-001-0000001/1", ref, date, "s.k.verma", "a/c holder", "WL1",
            "000000000001", "B1", "BANK0000001", amount, amount, status, "12/4/2020", "UTR1", reason]


def detail_page(rows, tables: int = 3) -> str:
    lead = "<table><tr><th colspan=17>Transactions</th></tr><tr><th>Sr</th></tr></table>"
    body = "".join("<tr>" + "".join(f"<td>{c}</td>" for c in r) + "</tr>" for r in rows)
    extra = "" if tables >= 3 else ""
    return f"<html><body>{HEADER}{lead}<table><tr><td>Sr No</td><td>Block</td></tr>{body}</table>{extra}</body></html>"
