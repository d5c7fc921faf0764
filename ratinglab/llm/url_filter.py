"""Judge URLs by a list of host and path rules kept as a sorted array of digests.

The list is written once as a file: the 64-bit xxHash of every rule in ascending order, and the rules'
own strings. Spark copies the file to each executor, where tasks map it into memory, so that its pages
are shared and only those that are probed are read.
"""

from __future__ import annotations

import hashlib
import json
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark import SparkFiles
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ratinglab.session import path_exists, work_root

MAX_INDEX_BYTES = 1 << 30
_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def url_host(url: Column) -> Column:
    """What stands between the first ``://`` and the next ``/``, ``?`` or ``#``, A-Z in lower case."""
    return F.translate(_after_scheme(url, r"(?s)^([^/?#]*)"), _UPPER, _LOWER)


def url_path(url: Column) -> Column:
    """What follows the host up to ``?`` or ``#``."""
    return _after_scheme(url, r"(?s)^[^/?#]*([^?#]*)")


def _after_scheme(url: Column, pattern: str) -> Column:
    at = F.coalesce(F.instr(url, "://"), F.lit(0))
    return F.when(at > 0, F.regexp_extract(F.substr(url, at + 3), pattern, 1)).otherwise("")


def build_index(rules: Iterable[tuple[str, str, str]]) -> bytes:
    """The index file of rules (host, path prefix, verdict). A rule listed twice keeps its last verdict."""
    verdicts = {host + path: (verdict, len(path)) for host, path, verdict in rules}
    texts = sorted(verdicts, key=xxhash.xxh64_intdigest)
    raw = [t.encode() for t in texts]
    names = sorted({v for v, _ in verdicts.values()})
    head = {"rules": len(texts), "verdicts": names, "path_lengths": sorted({n for _, n in verdicts.values()}, reverse=True)}
    header = json.dumps(head).encode()
    parts = (
        np.array([len(header)], "<i8"),
        np.frombuffer(header.ljust(-len(header) % 8 + len(header)), np.uint8),
        np.fromiter(map(xxhash.xxh64_intdigest, texts), "<u8", len(texts)),
        np.cumsum([0, *map(len, raw)], dtype="<i8"),
        np.array([names.index(verdicts[t][0]) for t in texts], np.uint8),
        np.frombuffer(b"".join(raw), np.uint8),
    )
    return b"".join(p.tobytes() for p in parts)


class UrlIndex:
    """Reads an index file through a memory map."""

    def __init__(self, path: str) -> None:
        file = np.memmap(path, np.uint8, "r")
        at = 8 + int(file[:8].view("<i8")[0])
        head = json.loads(file[8:at].tobytes())
        at, n = -(-at // 8) * 8, head["rules"]
        self.verdicts, self.path_lengths = head["verdicts"], head["path_lengths"]
        self.digests, self.bounds = file[at : at + 8 * n].view("<u8"), file[at + 8 * n : at + 16 * n + 8].view("<i8")
        self.verdict, self.text = file[at + 16 * n + 8 : at + 17 * n + 8], file[at + 17 * n + 8 :]

    def candidates(self, host: str, path: str) -> list[str]:
        """All strings that a fitting rule can have, longest first; of equal ones the longer host first."""
        hosts, at = [], 0
        while host[at:]:
            hosts.append(host[at:])
            at = host.find(".", at) + 1 or len(host)
        return sorted((h + path[:n] for h in hosts for n in self.path_lengths if n <= len(path)), key=len, reverse=True)

    def judge(self, hosts: list[str], paths: list[str]) -> list[tuple[str, str] | None]:
        """The longest fitting rule of each URL and its verdict."""
        tried = [self.candidates(h, p) for h, p in zip(hosts, paths, strict=True)]
        texts = [t for own in tried for t in own]
        owner = np.repeat(np.arange(len(tried)), [len(own) for own in tried])
        probes = np.fromiter(map(xxhash.xxh64_intdigest, texts), "<u8", len(texts))
        at, found = np.searchsorted(self.digests, probes), [None] * len(tried)
        known = at < len(self.digests)
        known[known] = self.digests[at[known]] == probes[known]
        for i in np.flatnonzero(known).tolist():
            k = int(at[i])
            while found[owner[i]] is None and k < len(self.digests) and self.digests[k] == probes[i]:
                if self.text[self.bounds[k] : self.bounds[k + 1]].tobytes() == texts[i].encode():
                    found[owner[i]] = texts[i], self.verdicts[self.verdict[k]]
                k += 1
        return found


def share_index(spark: SparkSession, index: bytes) -> str:
    """Store an index file in the shared work folder and have Spark copy it to the executors; returns its name."""
    if len(index) > MAX_INDEX_BYTES:
        raise ValueError(f"the URL index takes {len(index)} bytes; {MAX_INDEX_BYTES} are allowed")
    name = f"url-rules-{hashlib.sha256(index).hexdigest()[:32]}.index"
    path = f"{work_root(spark)}/{name}"
    if not path_exists(spark, path):
        target = spark._jvm.org.apache.hadoop.fs.Path(path)
        out = target.getFileSystem(spark._jsc.hadoopConfiguration()).create(target)
        out.write(bytearray(index))
        out.close()
    spark.sparkContext.addFile(path)
    return name


def judge_urls(pages: DataFrame, rules: Iterable[tuple[str, str, str]], default: str = "allow", key: str = "page_id", url: str = "url") -> DataFrame:
    """The verdict on every URL.

    A rule (host, path prefix, verdict) fits its host and all subdomains where the URL's path starts
    with its path; the longest fitting rule decides, ``default`` where none fits. Returns ``key``,
    ``host``, ``path``, ``rule`` (null where none fits) and ``verdict``. A null URL, or one without
    ``://``, has an empty host and path and fits no rule. Repeated rows are judged once each.
    """
    name = share_index(pages.sparkSession, build_index(rules))

    def judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        index = UrlIndex(SparkFiles.get(name))
        for batch in batches:
            found = index.judge(batch.column("host").to_pylist(), batch.column("path").to_pylist())
            rule = pa.array([f and f[0] for f in found], pa.string())
            verdict = pa.array([f[1] if f else default for f in found], pa.string())
            yield pa.RecordBatch.from_arrays([*batch.columns, rule, verdict], names=[key, "host", "path", "rule", "verdict"])

    parsed = pages.select(pages[key].alias("key"), url_host(pages[url]).alias("host"), url_path(pages[url]).alias("path"))
    return parsed.mapInArrow(judge, f"`{key}` {pages.schema[key].dataType.simpleString()}, host string, path string, rule string, verdict string")
