"""A plain-Python model of the job rules, used by the tests as a brute-force
version on small tables. It reads Parquet with pyarrow and walks every
record with the standard ``json`` module; it shares no code with the
library."""

from __future__ import annotations

import datetime as dt
import json
import re
from collections import defaultdict

import pyarrow.parquet as pq

STATIC = {"seal_id": "seal999", "env": "enrich"}


def load(folder: str, name: str) -> list:
    return pq.read_table(f"{folder}/{name}.parquet").to_pylist()


def _as_map(value):
    if value is None:
        return None
    return dict(value) if not isinstance(value, dict) else value


def distinct_messages(folder: str) -> list:
    seen, out = set(), []
    for r in load(folder, "pubsub_messages"):
        if r["message_id"] in seen:
            continue
        seen.add(r["message_id"])
        r["attributes"] = _as_map(r["attributes"])
        out.append(r)
    return out


def _reject_constant(_):
    raise ValueError("not JSON")


def decode(data) -> tuple:
    """(status, value) for a body given as bytes or str."""
    if isinstance(data, (bytes, bytearray)):
        try:
            text = bytes(data).decode("utf-8")
        except UnicodeDecodeError:
            return "invalid_utf8", None
    else:
        text = data
    try:
        value = json.loads(text, parse_constant=_reject_constant)
    except (ValueError, RecursionError):
        return "malformed_json", None
    if not isinstance(value, dict):
        return "not_an_object", None
    return "ok", value


def decoded(folder: str) -> dict:
    """message_id -> (status, value, row)."""
    return {r["message_id"]: (*decode(r["data"]), r) for r in distinct_messages(folder)}


def project_id_of(rec: dict):
    res = rec.get("resource")
    if not isinstance(res, dict):
        return None
    labels = res.get("labels")
    if not isinstance(labels, dict):
        return None
    pid = labels.get("project_id")
    return pid if isinstance(pid, str) else None


def latest_projects(folder: str) -> dict:
    best = {}
    for r in load(folder, "project_listing"):
        cur = best.get(r["project_id"])
        if cur is None or r["version"] > cur["version"]:
            best[r["project_id"]] = r
    for r in best.values():
        r["labels"] = _as_map(r["labels"]) or {}
    return best


def label_text(v):
    if v is None:
        return None
    if isinstance(v, str):
        return v
    return json.dumps(v, separators=(",", ":"), ensure_ascii=False)


def lookups(folder: str) -> dict:
    """message_id -> (project_id, status, project row or None, record labels)."""
    dim = latest_projects(folder)
    out = {}
    for mid, (status, rec, _row) in decoded(folder).items():
        if status != "ok":
            continue
        pid = project_id_of(rec)
        labels = rec.get("resource", {}).get("labels") if isinstance(rec.get("resource"), dict) else None
        labels = labels if isinstance(labels, dict) else None
        if pid is None:
            out[mid] = (None, "missing_key", None, labels)
        elif pid not in dim:
            out[mid] = (pid, "unknown_project", None, labels)
        else:
            out[mid] = (pid, "found", dim[pid], labels)
    return out


def enriched_labels(folder: str) -> set:
    rows = set()
    for mid, (_pid, status, proj, labels) in lookups(folder).items():
        if status != "found":
            continue
        merged = {k: label_text(v) for k, v in labels.items()}
        merged.update(proj["labels"])
        merged.update(STATIC)
        rows.update((mid, k, v) for k, v in merged.items())
    return rows


# ---- conformance ---------------------------------------------------------

def declared_tree(folder: str, destination: str) -> dict:
    """path tuple -> (type, mode), plus children lists."""
    fields = sorted((r for r in load(folder, "schema_fields") if r["destination"] == destination),
                    key=lambda r: r["field_order"])
    tree = {(): {"type": "RECORD", "mode": "NULLABLE", "children": {}}}
    for r in fields:
        parts = tuple(r["path"].split("."))
        node = {"type": r["field_type"], "mode": r["mode"], "children": {}}
        tree[parts[:-1]]["children"][parts[-1]] = node
        tree[parts] = node
    return tree[()]


def kind(v) -> str:
    if v is None:
        return "null"
    if isinstance(v, bool):
        return "boolean"
    if isinstance(v, int):
        return "integer" if -(2 ** 63) <= v < 2 ** 63 else "number"
    if isinstance(v, float):
        return "number"
    if isinstance(v, str):
        return "string"
    if isinstance(v, list):
        return "array"
    return "object"


def quote(key: str, special: str = ".`") -> str:
    if any(c in key for c in special):
        return "`" + key.replace("`", "``") + "`"
    return key


def check(rec: dict, node: dict) -> tuple:
    """(unknown paths, mismatch (path, kind) pairs) of a decoded object."""
    unknown, mismatch = set(), set()

    def members(obj, node, prefix):
        names = set(node["children"]) or {"__unknown__"}
        for k, v in obj.items():
            if k not in names:
                unknown.add(prefix + quote(k))
        for name, child in node["children"].items():
            if name in obj:
                value(obj[name], child, prefix + name)

    def scalar(v, child, path):
        k = kind(v)
        t = child["type"]
        ok = {"STRING": k in ("string", "integer", "number", "boolean"),
              "BOOLEAN": k == "boolean" or (k == "string" and v in ("true", "false")),
              "INTEGER": k == "integer",
              "FLOAT": k in ("integer", "number")}[t]
        if not ok:
            mismatch.add((path, k))

    def element(e, child, path):
        k = kind(e)
        if k == "null":
            return
        if child["type"] == "RECORD":
            if k == "object":
                members(e, child, path + ".")
            else:
                mismatch.add((path, k))
        elif k in ("object", "array"):
            mismatch.add((path, k))
        else:
            scalar(e, child, path)

    def value(v, child, path):
        k = kind(v)
        if k == "null":
            return
        if child["mode"] == "REPEATED":
            if k != "array":
                mismatch.add((path, k))
            else:
                for e in v:
                    element(e, child, path)
        elif child["type"] == "RECORD":
            if k != "object":
                mismatch.add((path, k))
            else:
                members(v, child, path + ".")
        elif k in ("object", "array"):
            mismatch.add((path, k))
        else:
            scalar(v, child, path)

    members(rec, node, "")
    return unknown, mismatch


def reasons(folder: str) -> dict:
    tree = declared_tree(folder, "audit_logs.entries")
    out = {}
    for mid, (status, rec, _row) in decoded(folder).items():
        if status != "ok":
            out[mid] = status
            continue
        unknown, mismatch = check(rec, tree)
        out[mid] = "type_mismatch" if mismatch else "unknown_field" if unknown else "accepted"
    return out


def utc_day(ts: dt.datetime) -> dt.date:
    if ts.tzinfo is not None:
        ts = ts.astimezone(dt.timezone.utc)
    return ts.date()


_RFC = re.compile(r"^(\d{4}-\d{2}-\d{2})[Tt](\d{2}:\d{2}:\d{2})(?:\.(\d{1,9}))?([Zz]|[+-]\d{2}:\d{2})$")


def parse_rfc3339(text):
    if not isinstance(text, str):
        return None
    m = _RFC.match(text)
    if not m:
        return None
    frac = (m.group(3) or "").ljust(6, "0")[:6]
    zone = "+00:00" if m.group(4) in ("Z", "z") else m.group(4)
    try:
        return dt.datetime.fromisoformat(f"{m.group(1)}T{m.group(2)}.{frac}{zone}")
    except ValueError:
        return None


def grouped(rows, key) -> dict:
    out = defaultdict(list)
    for r in rows:
        out[key(r)].append(r)
    return out


# ---- walks and inference -------------------------------------------------

def leaves(value, path="") -> dict:
    """path -> compact JSON of every leaf, list positions as [i]."""
    out = {}
    if isinstance(value, dict) and value:
        for k, v in value.items():
            key = quote(k, ".[`")
            out.update(leaves(v, key if not path else f"{path}.{key}"))
    elif isinstance(value, list) and value:
        for i, v in enumerate(value):
            out.update(leaves(v, f"{path}[{i}]"))
    elif path:
        out[path] = json.dumps(value, separators=(",", ":"), ensure_ascii=False)
    return out


def shape(value, parts=(), level=0, out=None) -> set:
    """Distinct (parts, list level, kind) of every value below the root."""
    out = set() if out is None else out
    if parts:
        out.add((parts, level, kind(value)))
    if isinstance(value, dict):
        for k, v in value.items():
            shape(v, parts + (k,), 0, out)
    elif isinstance(value, list):
        for v in value:
            shape(v, parts, level + 1, out)
    return out


def infer(docs: list, existing: set = frozenset()) -> dict:
    """parts -> (field_type, mode, messages) by the inference rules."""
    levels, messages = {}, defaultdict(int)
    for doc in docs:
        seen = shape(doc)
        for parts in {p for p, _l, _k in seen}:
            messages[parts] += 1
        for parts, level, k in seen:
            lv = levels.setdefault(parts, {})
            if k != "null":
                lv.setdefault(level, set()).add(k)

    def base(ks):
        if ks == {"boolean"}:
            return "BOOLEAN"
        if ks == {"integer"}:
            return "INTEGER"
        if ks and ks <= {"integer", "number"}:
            return "FLOAT"
        if ks == {"string"}:
            return "STRING"
        if ks == {"object"}:
            return "RECORD"
        return None

    out = {}
    for parts, lv in levels.items():
        direct = lv.get(0, set())
        if "array" in direct:
            el = lv.get(1, set())
            if direct != {"array"} or "array" in el:
                t, m = "CONFLICT", None
            elif not el:
                t, m = "STRING", "REPEATED"
            else:
                t = base(el)
                t, m = (t, "REPEATED") if t else ("CONFLICT", None)
        elif not direct:
            t, m = "STRING", "NULLABLE"
        else:
            t = base(direct)
            t, m = (t, "NULLABLE") if t else ("CONFLICT", None)
        out[parts] = [t, m, messages[parts]]
    groups = defaultdict(set)
    for parts in set(out) | set(existing):
        groups[(parts[:-1], parts[-1].lower())].add(parts)
    for spellings in groups.values():
        if len(spellings) < 2:
            continue
        declared = sorted(p for p in spellings if p in existing)
        winner = declared[0] if declared else min(
            spellings, key=lambda p: (-out[p][2], p[-1].encode("utf-8")))
        for p in spellings:
            if p != winner and p in out:
                out[p][0], out[p][1] = "CONFLICT", None
    for parts, (t, _m, n) in list(out.items()):
        if t == "RECORD" and not any(len(p) == len(parts) + 1 and p[:-1] == parts for p in out):
            out[parts + ("__unknown__",)] = ["STRING", "NULLABLE", n]
    return {p: tuple(v) for p, v in out.items()}
