"""A literal, row-by-row model of the warehouse load, for tests only.

It applies batches one at a time exactly as the load rules read, in plain
Python over small inputs, so the Spark plans (which compute all batches at once)
can be compared against it.
"""

from __future__ import annotations

import datetime as dt
import hashlib
import re

DEC = re.compile(r"[+-]?[0-9]+(\.[0-9]+)?")
ATTRS = ["Phone", "AddressLine1", "AddressLine2", "City", "State", "PostalCode", "Country"]


def fold(s):
    return None if s is None else s.rstrip(" ").lower()


def parse_date(s):
    if s is None:
        return None
    if re.fullmatch(r"\d{4}-\d{2}-\d{2}", s):
        try:
            return dt.date(int(s[:4]), int(s[5:7]), int(s[8:10]))
        except ValueError:
            return None
    m = re.fullmatch(r"(\d{1,2})/(\d{1,2})/(\d{4})( (\d{1,2}):(\d{2}))?", s)
    if m:
        if m.group(4) and (int(m.group(5)) > 23 or int(m.group(6)) > 59):
            return None
        try:
            return dt.date(int(m.group(3)), int(m.group(1)), int(m.group(2)))
        except ValueError:
            return None
    return None


def is_dec(s):
    return s is not None and bool(DEC.fullmatch(s.strip(" ")))


def line_valid(r):
    if r["SalesOrderId"] is None or r["LineItemId"] is None:
        return False
    if not (is_dec(r["Quantity"]) and is_dec(r["UnitPrice"]) and is_dec(r["TotalAmount"])):
        return False
    if parse_date(r["Date"]) is None or r["Status"] is None:
        return False
    return len(r["SalesOrderId"]) <= 20 and len(r["LineItemId"]) <= 10 and len(r["Status"]) <= 20


def by_batch(rows):
    out = {}
    for r in rows:
        out.setdefault(r["batch_no"], []).append(r)
    return dict(sorted(out.items()))


def customer_dimension(rows, upto=None):
    """DimCustomer keyed by folded name, plus the per-batch change log."""
    dim, log = {}, []
    for b, batch in by_batch(rows).items():
        if upto is not None and b > upto:
            break
        as_of = max(r["extracted_at"] for r in batch).date()
        kept = []
        for r in batch:
            if r["CUSTOMERNAME"] is None:
                continue
            row = {
                "Name": r["CUSTOMERNAME"], "Phone": r["PHONE"], "AddressLine1": r["ADDRESSLINE1"],
                "AddressLine2": None if r["ADDRESSLINE2"] == "nan" else r["ADDRESSLINE2"],
                "City": r["CITY"], "State": None if r["STATE"] == "nan" else r["STATE"],
                "PostalCode": None if r["POSTALCODE"] == "nan" else r["POSTALCODE"], "Country": r["COUNTRY"],
            }
            kept.append(row)
        bad = False
        for row in kept:
            if any(row[c] is None for c in ("Phone", "AddressLine1", "City", "Country")):
                bad = True
            for c, n in (("Name", 50), ("Phone", 20), ("AddressLine1", 50), ("AddressLine2", 50), ("City", 50),
                         ("State", 50), ("PostalCode", 20), ("Country", 50)):
                if row[c] is not None and len(row[c]) > n:
                    bad = True
        if bad:
            continue
        chosen = {}
        for row in kept:
            k = fold(row["Name"])
            key = tuple("" if row[a] is None else "\x01" + row[a] for a in ["Name"] + ATTRS)
            if k not in chosen or key < chosen[k][0]:
                chosen[k] = (key, row)
        new = sorted(k for k in chosen if k not in dim)
        top = max([m["CustomerSK"] for m in dim.values()], default=0)
        for k, (_, row) in chosen.items():
            if k in dim:
                m = dim[k]
                if any(m[a] is not None and row[a] is not None and m[a] != row[a] for a in ATTRS):
                    changed = [a for a in ATTRS if m[a] != row[a]]
                    log.append((b, m["CustomerSK"], changed))
                    for a in ATTRS:
                        m[a] = row[a]
        for i, k in enumerate(new, 1):
            row = chosen[k][1]
            dim[k] = {"CustomerSK": top + i, **row, "DateInserted": as_of, "batch": b}
    return dim, log


def product_dimension(rows):
    dim = {}
    for b, batch in by_batch(rows).items():
        as_of = max(r["extracted_at"] for r in batch).date()
        kept = [r for r in batch if r["PRODUCTCODE"] is not None]
        if any(r["PRODUCTLINE"] is None or len(r["PRODUCTCODE"]) > 20 or len(r["PRODUCTLINE"]) > 50 for r in kept):
            continue
        chosen = {}
        for r in kept:
            k = fold(r["PRODUCTCODE"])
            key = (r["PRODUCTCODE"], r["PRODUCTLINE"])
            if k not in chosen or key < chosen[k][0]:
                chosen[k] = (key, r)
        new = sorted(k for k in chosen if k not in dim)
        top = max([m["ProductSK"] for m in dim.values()], default=0)
        for k, (_, r) in chosen.items():
            if k in dim and dim[k]["Name"] != r["PRODUCTLINE"]:
                dim[k]["Name"] = r["PRODUCTLINE"]
        for i, k in enumerate(new, 1):
            r = chosen[k][1]
            dim[k] = {"ProductSK": top + i, "Code": r["PRODUCTCODE"], "Name": r["PRODUCTLINE"], "DateInserted": as_of, "batch": b}
    return dim


def date_dimension(rows):
    kept = [r for r in rows if r["ORDERDATE"] not in (None, "")]
    parsed = [parse_date(r["ORDERDATE"]) for r in kept]
    if any(p is None for p in parsed):
        return {}
    as_of = max(r["extracted_at"] for r in kept).date()
    return {d: {"DateSK": i, "Date": d, "DateInserted": as_of} for i, d in enumerate(sorted(set(parsed)), 1)}


def fact_load(sales, customers, products, dates):
    """FactSales after all batches, each stored row as a dict (with its batch)."""
    cust_rows = by_batch(customers)
    prod_rows = by_batch(products)
    ddim = date_dimension(dates)
    fact = []
    for b, batch in by_batch(sales).items():
        cdim, _ = customer_dimension([r for bb, rs in cust_rows.items() if bb <= b for r in rs])
        pdim = product_dimension([r for bb, rs in prod_rows.items() if bb <= b for r in rs])
        if not all(line_valid(r) for r in batch):
            continue
        as_of = max(r["extracted_at"] for r in batch).date()
        hashes = set()
        new = []
        for r in batch:
            h = hashlib.md5((r["SalesOrderId"] + r["LineItemId"]).encode()).digest()
            hashes.add(h)
            c = cdim.get(fold(r["Customer"]))
            p = pdim.get(fold(r["Product"]))
            d = ddim.get(parse_date(r["Date"]))
            new.append({
                "CustomerSK": c["CustomerSK"] if c else -1, "ProductSK": p["ProductSK"] if p else -1,
                "DateSK": d["DateSK"] if d else -1, "SalesOrderId": r["SalesOrderId"], "LineItemId": r["LineItemId"],
                "Quantity": float(r["Quantity"].strip(" ")), "UnitPrice": float(r["UnitPrice"].strip(" ")),
                "TotalAmount": float(r["TotalAmount"].strip(" ")), "Status": r["Status"], "DateInserted": as_of,
                "HashValue": h, "batch": b,
            })
        fact = [f for f in fact if f["HashValue"] not in hashes] + new
    return fact
