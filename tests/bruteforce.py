"""A line-by-line, load-by-load replay in plain Python, used only as a test oracle.

It follows the loaders' rules literally: loads in landing order, each
line converted on its own, rows replaced by key in dictionaries, and the
touched wafers and lots recounted after every measurement load. It is
slow and single-machine on purpose; the Spark plans must agree with it.
"""

from __future__ import annotations

import math
import re
from dataclasses import dataclass, field

import pyarrow.parquet as pq

KINDS = {"duts": "dut_lines", "test_items": "item_lines", "test_data": "measurement_lines"}
REQUIRED = {"duts": ["cellName"], "test_items": ["item"], "test_data": ["lot", "wafer", "x", "y", "measurement"]}


def jsplit(line: str) -> list[str]:
    if line == "":
        return [""]
    parts = line.split(",")
    while parts and parts[-1] == "":
        parts.pop()
    return parts


def jtrim(s: str) -> str:
    i, j = 0, len(s)
    while i < j and ord(s[i]) <= 0x20:
        i += 1
    while j > i and ord(s[j - 1]) <= 0x20:
        j -= 1
    return s[i:j]


def jint(s: str):
    t = jtrim(s)
    m = re.fullmatch(r"[+-]?([^\W_]+)", t)
    if not m or not all(c.isdecimal() and ord(c) < 0x10000 for c in m.group(1)):
        return None
    v = int(t)
    return v if -(2 ** 31) <= v < 2 ** 31 else None


_DEC = re.compile(r"[+-]?(NaN|Infinity|([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[fFdD]?)")
_HEX = re.compile(r"([+-]?)0[xX]([0-9a-fA-F]+\.?[0-9a-fA-F]*|\.[0-9a-fA-F]+)[pP]([+-]?[0-9]+)[fFdD]?")


def jdouble(s: str):
    t = jtrim(s)
    if _DEC.fullmatch(t):
        body = t.rstrip("fFdD") if t[-1] in "fFdD" and not t.endswith(("NaN", "Infinity")) else t
        if body.lstrip("+-") == "NaN":
            return float("nan")
        if body.lstrip("+-") == "Infinity":
            return float("-inf") if body.startswith("-") else float("inf")
        return float(body)
    m = _HEX.fullmatch(t)
    if m:
        sign, mant, exp = m.groups()
        return float.fromhex(f"{sign}0x{mant}p{exp}")
    return None


def get(cells, names, name):
    """Cell at the first position of name, or None."""
    if name not in names:
        return None
    i = names.index(name)
    return cells[i] if i < len(cells) else None


def present(c) -> bool:
    return c is not None and c != ""


@dataclass
class World:
    duts: dict = field(default_factory=dict)
    items: dict = field(default_factory=dict)
    data: dict = field(default_factory=dict)
    wafers: dict = field(default_factory=dict)
    lots: dict = field(default_factory=dict)
    outcomes: dict = field(default_factory=dict)
    rejected: dict = field(default_factory=dict)
    wafer_history: dict = field(default_factory=dict)
    lot_history: dict = field(default_factory=dict)
    arrived: dict = field(default_factory=dict)  # (load, *key): a load's reading and its test item at that moment


def _table(root: str, name: str) -> list[dict]:
    return pq.read_table(f"{root}/{name}.parquet").to_pylist()


def convert_dut(names, cells):
    c = get(cells, names, "cellName")
    if not present(c):
        return None, "missing cellName"
    module = design = ""
    attrs = {}
    for i, n in enumerate(names):
        if i >= len(cells) or n == "cellName":
            continue
        v = jtrim(cells[i])
        if n == "module":
            if v != "":
                module = v
        elif n == "designType":
            if v != "":
                design = v
        else:
            attrs[n] = v
    return {"dut_name": c, "module": module, "design_type": design, "attributes": attrs}, None


ITEM_TEXT = {"unit": "unit", "measurementType": "measurement", "formula": "formula", "structureName": "dut_name"}
ITEM_LIM = {"target": "target", "specLow": "hard_low", "specHigh": "hard_high",
            "controlLow": "soft_low", "controlHigh": "soft_high"}


def convert_item(names, cells):
    c = get(cells, names, "item")
    if not present(c):
        return None, "missing item"
    if len(cells) > len(names):
        return None, "too many cells"
    row = {"item": jtrim(c), **{v: "" for v in ITEM_TEXT.values()}, **{v: None for v in ITEM_LIM.values()}}
    for i, n in enumerate(names):
        if i >= len(cells):
            continue
        if n in ITEM_TEXT:
            row[ITEM_TEXT[n]] = jtrim(cells[i])
        elif n in ITEM_LIM:
            row[ITEM_LIM[n]] = jdouble(cells[i])
    return row, None


def convert_reading(names, cells):
    f = {n: get(cells, names, n) for n in ("lot", "wafer", "x", "y", "measurement", "value", "yield")}
    for n in ("lot", "wafer"):
        if not present(f[n]):
            return None, f"missing {n}"
    for n in ("x", "y"):
        if not present(f[n]):
            return None, f"missing {n}"
        if jint(f[n]) is None:
            return None, f"bad {n}"
    if not present(f["measurement"]):
        return None, "missing measurement"
    return {
        "lot": jtrim(f["lot"]), "wafer": jtrim(f["wafer"]), "x": jint(f["x"]), "y": jint(f["y"]),
        "measurement": jtrim(f["measurement"]),
        "value": jdouble(f["value"]) if present(f["value"]) else None,
        "yield_type": jtrim(f["yield"]) if present(f["yield"]) else None,
    }, None


def replay(root: str) -> World:
    projects = {p["project_name"]: p["project_id"] for p in _table(root, "projects")}
    loads = sorted(_table(root, "loads"), key=lambda r: (r["loaded_at"], r["load_id"]))
    lines: dict = {}
    for kind, t in KINDS.items():
        for r in _table(root, t):
            lines.setdefault((kind, r["load_id"]), {})[r["line_no"]] = r["line"]
    w = World()
    for load in loads:
        lid, kind = load["load_id"], load["kind"]
        pid = projects.get(load["project_name"])
        if pid is None:
            w.outcomes[lid] = ("project_error", None, None)
            continue
        file_lines = lines.get((kind, lid), {})
        if not file_lines or 1 not in file_lines:
            w.outcomes[lid] = ("format_error", None, None)
            continue
        header = file_lines[1]
        names = [jtrim(n) for n in jsplit(header)]
        if any(req not in names for req in REQUIRED[kind]):
            w.outcomes[lid] = ("format_error", None, None)
            continue
        data = [(no, ln) for no, ln in sorted(file_lines.items()) if no != 1 and ln != header]
        accepted = 0
        touched = set()
        for no, ln in data:
            cells = jsplit(ln)
            if kind == "duts":
                row, why = convert_dut(names, cells)
                if row:
                    w.duts[(pid, row["dut_name"])] = row
            elif kind == "test_items":
                row, why = convert_item(names, cells)
                if row:
                    w.items[(pid, row["item"])] = row
            else:
                lot, wafer = get(cells, names, "lot"), get(cells, names, "wafer")
                if lot is not None and wafer is not None:
                    touched.add((pid, jtrim(lot), jtrim(wafer)))
                row, why = convert_reading(names, cells)
                if row:
                    key = (pid, row["lot"], row["wafer"], row["x"], row["y"], row["measurement"])
                    w.data[key] = row
                    w.arrived[(lid, *key)] = (row, w.items.get((pid, row["measurement"])))
            if row:
                accepted += 1
            else:
                w.rejected[(lid, no)] = (kind, ln, why)
        w.outcomes[lid] = ("loaded", len(data), accepted)
        if kind == "test_data":
            for wk in touched:
                rows = [k for k in w.data if k[:3] == wk]
                dies = {(k[3], k[4]) for k in rows}
                w.wafers[wk] = (len(dies), len(rows))
                w.wafer_history[(lid, *wk)] = (len(dies), len(rows))
            for lk in {wk[:2] for wk in touched}:
                cnt = sum(1 for k in w.wafers if k[:2] == lk)
                w.lots[lk] = cnt
                w.lot_history[(lid, *lk)] = cnt
    return w


def same_value(a, b) -> bool:
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, float) and isinstance(b, float):
        if math.isnan(a) or math.isnan(b):
            return math.isnan(a) and math.isnan(b)
        return a == b
    return a == b
