"""Brute-force, single-process models of every job, written straight from the rules.

The tests run each Spark job and compare its rows with these plain-Python
versions over small table folders.  Nothing here is fast or distributed; it is
meant to be obviously right.
"""

from __future__ import annotations

import json
import math
import re
from collections import Counter, defaultdict

import pyarrow.parquet as pq
import regex

from termgrove.functions.stemming import porter_stem
from termgrove.functions.stopwords import CORE_STOP_WORDS, EXTENDED_STOP_WORDS

CORE = set(CORE_STOP_WORDS)
EXTENDED = set(EXTENDED_STOP_WORDS)
UNICODE_TOKEN = regex.compile(r"[\p{L}\p{N}]+")
ASCII_TOKEN = re.compile(r"[a-z0-9_]+")
ROOT = "/data/corpus/"


def rows(folder: str, table: str) -> list[dict]:
    return pq.read_table(f"{folder}/{table}.parquet").to_pylist()


def fold(w: str) -> str:
    if len(w) <= 2:
        return w
    if w.endswith("sses") or w.endswith("ies"):
        return w[:-2]
    if w.endswith("ss"):
        return w
    if w.endswith("s"):
        return w[:-1]
    return w


def decode(content) -> str:
    return "" if content is None else bytes(content).decode("utf-8", errors="ignore")


def utokens(text: str) -> list[str]:
    return UNICODE_TOKEN.findall((text or "").lower())


def atokens(text: str) -> list[str]:
    return ASCII_TOKEN.findall((text or "").lower())


def base(path: str) -> str:
    return path.rsplit("/", 1)[-1]


def folder_of(path: str) -> str:
    return path.rsplit("/", 1)[0] if "/" in path else ""


def current_files(folder: str) -> list[dict]:
    best = {}
    for r in rows(folder, "corpus_files"):
        key = (r["modified_at"], r["file_id"])
        if r["path"] not in best or key > (best[r["path"]]["modified_at"], best[r["path"]]["file_id"]):
            best[r["path"]] = r
    return list(best.values())


def is_txt(path: str) -> bool:
    n = base(path)
    return n.endswith(".txt") and not n.startswith(".")


def postings_of(docs, stop, stem) -> dict:
    """{(term, doc): tf} of (doc, text) pairs."""
    out = Counter()
    for doc, text in docs:
        for t in utokens(text):
            if t in stop:
                continue
            out[(stem(t), doc)] += 1
    return dict(out)


def stemmed_index(folder: str, by_path: bool = False) -> dict:
    docs = [((f["path"] if by_path else base(f["path"])), decode(f["content"])) for f in current_files(folder)]
    return postings_of(docs, CORE, fold)


def normalize(index: dict, stem=fold) -> dict:
    out = Counter()
    for (term, doc), tf in index.items():
        t = term.lower()
        if t in CORE:
            continue
        out[(stem(t), doc)] += tf
    return dict(out)


def filtered_index(folder: str) -> dict:
    docs = [(base(f["path"]), decode(f["content"])) for f in current_files(folder) if is_txt(f["path"])]
    return postings_of(docs, EXTENDED, lambda t: t)


def raw_index(folder: str) -> dict:
    out = Counter()
    for r in rows(folder, "dump_lines"):
        for t in atokens(r["line"]):
            out[(t, base(r["path"]))] += 1
    return dict(out)


def lines_stemmed_index(folder: str) -> dict:
    return postings_of([(base(r["path"]), r["line"]) for r in rows(folder, "dump_lines")], CORE, fold)


def as_rows(index: dict) -> set:
    return {(t, d, tf) for (t, d), tf in index.items()}


# ---------------------------------------------------------------------------
# Index text
# ---------------------------------------------------------------------------

WS = regex.compile(r"[\s\x1c-\x1f]+")


def ws_split(s: str) -> list[str]:
    return [p for p in WS.split(s or "") if p]


def strict_int(s: str):
    if not re.fullmatch(r"[+-]?[0-9]+", s):
        return None
    v = int(s)
    return v if -(2 ** 63) <= v < 2 ** 63 else None


def import_index(folder: str) -> dict:
    out = Counter()
    seen = set()
    for r in rows(folder, "index_lines"):
        pieces = ws_split(r["line"])
        if not pieces:
            continue
        term = pieces[0].lower()
        if term in CORE:
            continue
        term = fold(term)
        index = folder_of(r["file"])
        per_doc = {}
        for item in pieces[1:]:
            if ":" not in item:
                continue
            doc, cnt = item.split(":", 1)
            v = strict_int(cnt)
            if v is None:
                continue
            per_doc[doc] = v
        for doc, v in per_doc.items():
            out[(index, term, doc)] += v
            seen.add((index, term, doc))
    return {k: out[k] for k in seen}


def bad_index_items(folder: str) -> set:
    res = set()
    for r in rows(folder, "index_lines"):
        pieces = ws_split(r["line"])
        f, n = r["file"], r["line_no"]
        if not pieces:
            res.add((f, n, 0, "", "empty_line"))
            continue
        if pieces[0].lower() in CORE:
            res.add((f, n, 0, pieces[0], "stop_term"))
            continue
        for i, item in enumerate(pieces[1:], start=1):
            if ":" not in item:
                res.add((f, n, i, item, "no_colon"))
                continue
            v = strict_int(item.split(":", 1)[1])
            if v is None:
                res.add((f, n, i, item, "bad_count"))
            elif v <= 0:
                res.add((f, n, i, item, "non_positive"))
    return res


def unreadable(doc: str) -> bool:
    return bool(regex.search(r"[\s\x1c-\x1f]|:", doc))


def tab_lines(index: dict) -> dict:
    per = defaultdict(list)
    for (t, d), tf in index.items():
        if not unreadable(d):
            per[t].append(f"{d}:{tf}")
    return {t: t + "\t" + "\t".join(sorted(items)) for t, items in per.items()}


def sorted_lines(index: dict) -> list:
    per = defaultdict(list)
    for (t, d), tf in index.items():
        if not unreadable(d):
            per[t].append((d, tf))
    out = []
    for i, t in enumerate(sorted(per), start=1):
        out.append((i, t, t + "\t" + " ".join(f"{d}:{tf}" for d, tf in sorted(per[t]))))
    return out


def capped_lines(index: dict, cap: int = 1000) -> set:
    per = defaultdict(list)
    for (t, d), tf in index.items():
        if not unreadable(d):
            per[t].append(f"{d}:{tf}")
    out = set()
    for t, items in per.items():
        items.sort()
        for c in range(0, len(items), cap):
            out.add((t, c // cap + 1, t + "\t" + "\t".join(items[c:c + cap])))
    return out


# ---------------------------------------------------------------------------
# Search
# ---------------------------------------------------------------------------

def analyze(query, keep_stop_in_phrase=False, stem=fold):
    words = ws_split(query or "")
    kept = [w for w in words if w.lower() not in CORE]
    if not kept:
        return None
    stems = [stem(w.lower()) for w in kept]
    phrase = " ".join(w.lower() for w in (words if keep_stop_in_phrase else kept))
    return Counter(stems), phrase


def texts_by_name(folder: str) -> dict:
    out = defaultdict(list)
    for f in current_files(folder):
        out[base(f["path"])].append(decode(f["content"]).lower())
    return out


def score_all(index: dict, texts: dict, query, keep_stop_in_phrase=False, stem=fold):
    a = analyze(query, keep_stop_in_phrase, stem)
    if a is None:
        return []
    qtf, phrase = a
    by_term = defaultdict(dict)
    for (t, d), tf in index.items():
        if t in qtf:
            by_term[t][d] = tf
    cands = set()
    for t in qtf:
        cands |= set(by_term[t])
    res = []
    for d in cands:
        tf_sum = sum(by_term[t].get(d, 0) * q for t, q in qtf.items())
        all_terms = all(d in by_term[t] for t in qtf)
        ph = any(phrase in txt for txt in texts.get(d, []))
        res.append((d, tf_sum, all_terms, ph, tf_sum + 5 * all_terms + 10 * ph))
    return res


def top5(index, texts, queries, keep_stop_in_phrase=False, stem=fold) -> set:
    out = set()
    for qid, q in queries:
        scored = sorted(score_all(index, texts, q, keep_stop_in_phrase, stem), key=lambda r: (-r[4], r[0]))[:5]
        for rank, (d, tf_sum, all_terms, ph, score) in enumerate(scored, start=1):
            out.add((qid, d, tf_sum, all_terms, ph, score, rank))
    return out


def log_queries(folder: str) -> list:
    return [(r["query_id"], r["query"]) for r in rows(folder, "search_log")]


# ---------------------------------------------------------------------------
# Run logs
# ---------------------------------------------------------------------------

def is_number(s):
    try:
        float(s)
    except (TypeError, ValueError):
        return None
    if not re.fullmatch(r"[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?", s):
        return None
    return float(s)


def run_metrics(folder: str) -> set:
    per = defaultdict(list)
    for r in rows(folder, "run_logs"):
        if r["source"] in ("stdout", "report"):
            per[r["run_id"]].append(r)
    out = set()
    for run, lines in per.items():
        files = terms = mem = rep = None
        for r in sorted(lines, key=lambda x: x["line_no"]):
            line = r["line"]
            pieces = ws_split(line.strip())
            if r["source"] == "stdout":
                if "Processed" in line and "files" in line:
                    if "Processed" in pieces:
                        i = pieces.index("Processed")
                        if i + 1 < len(pieces):
                            v = strict_int(pieces[i + 1])
                            if v is not None:
                                files = v
                elif "unique terms" in line.lower():
                    nums = [int(p) for p in pieces if re.fullmatch(r"[0-9]+", p) and int(p) > 100]
                    if nums:
                        terms = nums[0]
                elif "Peak memory usage:" in line:
                    parts = line.split(":")
                    p = ws_split(parts[1]) if len(parts) > 1 else []
                    v = is_number(p[0]) if p else None
                    if v is not None:
                        mem = v
            elif "Peak memory:" in line:
                parts = line.split(":")
                p = ws_split(parts[1]) if len(parts) > 1 else []
                v = is_number(p[0]) if p else None
                if v is not None:
                    rep = v
        out.add((run, files, terms, rep if rep is not None else mem))
    return out


def counter_memory(folder: str) -> set:
    last = {}
    for r in rows(folder, "run_logs"):
        if r["source"] == "counters" and "Physical memory" in r["line"]:
            if r["run_id"] not in last or r["line_no"] > last[r["run_id"]]["line_no"]:
                last[r["run_id"]] = r
    out = set()
    for run, r in last.items():
        line = r["line"]
        v = None
        if "(" in line:
            p = ws_split(line.split("(", 1)[1])
            v = is_number(p[0]) if p else None
        out.add((run, None if v is None else v / 1024))
    return out


def event_memory(folder: str) -> set:
    per = defaultdict(list)
    for r in rows(folder, "run_logs"):
        if r["source"] == "eventlog":
            per[r["run_id"]].append(r)
    out = set()
    for run, lines in per.items():
        val = None
        for r in sorted(lines, key=lambda x: x["line_no"]):
            if '"Event":"SparkExecutorMetrics"' not in r["line"]:
                continue
            try:
                ev = json.loads(r["line"])
            except ValueError:
                break
            pv = ev.get("peakValues") if isinstance(ev, dict) else None
            if not isinstance(pv, dict):
                break
            if "peakMemoryUsed" in pv:
                v = pv["peakMemoryUsed"]
                val = None if v is None else float(v) / 1048576
                break
        out.add((run, val))
    return out


def distinct_runs(folder: str) -> list:
    return list({r["run_id"]: r for r in rows(folder, "bench_runs")}.values())


def close(a, b, tol=1e-9):
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, float) or isinstance(b, float):
        return math.isclose(a, b, rel_tol=tol, abs_tol=tol)
    return a == b


__all__ = ["porter_stem"]


# ---------------------------------------------------------------------------
# Dataset slices
# ---------------------------------------------------------------------------

def dataset_of(path: str):
    """The folder right below the corpus root, or None outside it."""
    return path[len(ROOT):].split("/", 1)[0] if path.startswith(ROOT) else None


def docs_by_dataset(folder: str) -> dict:
    """{dataset: [(name, text)]} of the current corpus files."""
    out = defaultdict(list)
    for f in current_files(folder):
        out[dataset_of(f["path"])].append((base(f["path"]), decode(f["content"])))
    return out
