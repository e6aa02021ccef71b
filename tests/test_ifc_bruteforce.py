"""The IFC jobs against a plain Python reading of the same STEP text (character scanner)."""

import os
import re
from decimal import Decimal

import pandas as pd

from eavlake.operators.ifc import EXCLUDED_CATEGORIES, IFC_CLASS_NAMES
from eavlake.plans import ifc

KNOWN = {n.upper(): n for n in IFC_CLASS_NAMES}
START = re.compile(r"#(\d+)\s*=\s*(\w+)\s*\(")


def _split_top(text):
    out, depth, cur, in_str, i = [], 0, [], False, 0
    while i < len(text):
        c = text[i]
        if in_str:
            cur.append(c)
            if c == "'":
                if i + 1 < len(text) and text[i + 1] == "'":
                    cur.append("'")
                    i += 1
                else:
                    in_str = False
        elif c == "'":
            in_str = True
            cur.append(c)
        elif c == "(":
            depth += 1
            cur.append(c)
        elif c == ")":
            depth -= 1
            cur.append(c)
        elif c == "," and depth == 0:
            out.append("".join(cur).strip())
            cur = []
        else:
            cur.append(c)
        i += 1
    if "".join(cur).strip():
        out.append("".join(cur).strip())
    return out


def _instances(text):
    ents, i = {}, 0
    while True:
        m = START.search(text, i)
        if not m:
            return ents
        j, in_str = m.end(), False
        while j < len(text):
            c = text[j]
            if in_str:
                if c == "'":
                    if j + 1 < len(text) and text[j + 1] == "'":
                        j += 2
                        continue
                    in_str = False
            elif c == "'":
                in_str = True
            elif c == ";":
                break
            j += 1
        body = text[m.end():j].rstrip()
        ents[int(m.group(1))] = (m.group(2).upper(), _split_top(body[:-1]))
        i = j + 1


def _decode(arg):
    if arg is None or not (len(arg) >= 2 and arg[0] == "'" and arg[-1] == "'"):
        return None
    s, out, i = arg[1:-1], [], 0
    while i < len(s):
        if s.startswith("\\X2\\", i):
            end = s.index("\\X0\\", i)
            out.append(bytes.fromhex(s[i + 4:end]).decode("utf-16-be"))
            i = end + 4
        elif s.startswith("\\X\\", i):
            out.append(bytes.fromhex(s[i + 3:i + 5]).decode("latin-1"))
            i += 5
        elif s.startswith("''", i):
            out.append("'")
            i += 2
        else:
            out.append(s[i])
            i += 1
    return "".join(out)


def _number(x):
    text = format(Decimal(repr(x)), "f")
    if "." in text:
        text = text.rstrip("0").rstrip(".")
    return "0" if text == "-0" else text


def _value(item):
    if item is None or item == "$":
        return None
    m = re.fullmatch(r"(?s)\w+\s*\((.*)\)", item)
    inner = (m.group(1) if m else item).strip()
    if inner.startswith("'"):
        return _decode(inner), "string"
    if inner in (".T.", ".F."):
        return ("true" if inner == ".T." else "false"), "boolean"
    try:
        return _number(float(inner)), "number"
    except ValueError:
        return inner, "string"


def _refs(arg):
    return [int(x) for x in re.findall(r"#(\d+)", arg)] if arg and arg.startswith("(") else None


def _arg(a, i):
    return a[i] if i < len(a) else None


def _model(text):
    ents = _instances(text)
    values = {}
    for pid, (e, a) in ents.items():
        if e == "IFCPROPERTYSINGLEVALUE":
            v = _value(_arg(a, 2))
        elif e in ("IFCPROPERTYENUMERATEDVALUE", "IFCPROPERTYLISTVALUE"):
            items = _split_top(a[2][1:-1]) if _arg(a, 2) and a[2].startswith("(") else []
            texts = [t for t in (_value(x) for x in items) if t is not None]
            v = (", ".join(t[0] for t in texts), "string") if items else None
        elif e == "IFCPROPERTYBOUNDEDVALUE":
            up, lo = _value(_arg(a, 2)), _value(_arg(a, 3))
            v = None if up is None and lo is None else (
                f"{lo[0] if lo else ''} - {up[0] if up else ''}", "string")
        else:
            continue
        if v is not None:
            values[pid] = (_decode(a[0]), v[0], v[1])

    def named_set(sid):
        e, a = ents.get(sid, ("", []))
        return e == "IFCPROPERTYSET" and _decode(_arg(a, 2)) and _refs(_arg(a, 4))

    registered = set()
    for e, a in ents.values():
        if e == "IFCRELDEFINESBYTYPE":
            registered |= set(_refs(a[4]) or [])
        elif e == "IFCRELDEFINESBYPROPERTIES" and named_set(int(a[5][1:])):
            registered |= set(_refs(a[4]) or [])
    elements = {}
    for eid in registered:
        if eid not in ents:
            continue
        name = ents[eid][0]
        cat = KNOWN.get(name, "Ifc" + name[3:].lower().capitalize())
        if cat not in EXCLUDED_CATEGORIES:
            elements[eid] = (_decode(ents[eid][1][0]), cat)
    level = {}
    for rid in sorted(ents):
        e, a = ents[rid]
        if e != "IFCRELCONTAINEDINSPATIALSTRUCTURE":
            continue
        sid = int(a[5][1:])
        if ents.get(sid, ("",))[0] != "IFCBUILDINGSTOREY":
            continue
        sa = ents[sid][1]
        name = _decode(sa[2]) or _decode(sa[0]) or "No Level"
        for eid in _refs(a[4]) or []:
            level.setdefault(eid, name)
    cands = {eid: [] for eid in elements}
    for rid in sorted(ents):
        e, a = ents[rid]
        if e == "IFCRELDEFINESBYTYPE":
            tid = int(a[5][1:])
            sets = _refs(_arg(ents.get(tid, ("", []))[1], 5)) or []
            for so, sid in enumerate(sets):
                for po, pid in enumerate(_refs(_arg(ents.get(sid, ("", []))[1], 4)) or []):
                    if pid in values:
                        for eid in _refs(a[4]) or []:
                            if eid in cands:
                                cands[eid].append(((1, so, po), values[pid]))
        elif e == "IFCRELDEFINESBYPROPERTIES" and named_set(int(a[5][1:])):
            for po, pid in enumerate(_refs(ents[int(a[5][1:])][1][4])):
                if pid in values:
                    for eid in _refs(a[4]) or []:
                        if eid in cands:
                            cands[eid].append(((2, rid, po), values[pid]))
    out = {}
    for eid, (gid, cat) in elements.items():
        if not gid:
            continue
        win = {"category": ((0, 0, 0), (cat, "string")), "level": ((0, 0, 1), (level.get(eid, "No Level"), "string"))}
        for prec, (name, value, vtype) in cands[eid]:
            if name not in win or prec > win[name][0]:
                win[name] = (prec, (value, vtype))
        for name, (_, (value, vtype)) in win.items():
            falsy = value in ("", "false") or (vtype == "number" and float(value) == 0)
            if not falsy:
                out[(gid, name)] = (value, vtype)
    return out


def test_resolved_properties_match_python_reading(spark, sf_mid):
    lines = pd.read_parquet(os.path.join(sf_mid, "ifc_lines.parquet")).sort_values(["object_id", "line_no"])
    want = {}
    for obj, g in lines.groupby("object_id"):
        text = "".join(g.line)
        start = text.index("DATA;") + len("DATA;")
        body = text[start:text.index("ENDSEC;", start)]
        for (gid, name), v in _model(body).items():
            want[(obj, gid, name)] = v
    got = {(r.object_id, r.global_id, r.param_name): (r.value, r.value_type)
           for r in ifc.ifc_resolved_properties(spark, sf_mid).collect()}
    assert len(got) == len(want)
    diff = [k for k in want if got.get(k) != want[k]]
    assert not diff, [(k, got.get(k), want[k]) for k in diff[:5]]
