"""Allow and block rules for web addresses.

A rule names a host, which stands for all of its subdomains too, and a path
prefix.  The rules form a trie over the host's labels from the last to the
first and then over the path's segments.  An address walks down the trie; the
deepest rule on its way decides: most host labels first, then the longest path.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, field

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from surveyqa.llm.workers import free_name, save, ship_package, slices

ALLOW, BLOCK = "allow", "block"
TRIE_CHARS = 16_000_000  # host and path characters of the rules that one trie holds


@dataclass(frozen=True)
class Rule:
    host: str
    path: str
    verdict: str

    def __str__(self) -> str:
        return self.host + self.path


DEFAULT_RULES = (
    Rule("net", "/", BLOCK), Rule("example.net", "/en/", ALLOW),
    Rule("example.com", "/de/", BLOCK), Rule("org", "/fr/", ALLOW),
)


@dataclass(slots=True)
class Node:
    """A host label or a whole path segment, and the rules that end in the segment after it."""

    below: dict[str, Node] = field(default_factory=dict)
    paths: Node | None = None  # of a host label: the path rules of this host
    ends: dict[str, Rule] = field(default_factory=dict)  # by the start of a segment
    sizes: list[int] = field(default_factory=list)  # of these starts, longest first

    def rule_for(self, segment: str) -> Rule | None:
        """The rule with the longest start of ``segment``."""
        return next((self.ends[segment[:n]] for n in self.sizes if segment[:n] in self.ends), None)


def build_trie(rules: Sequence[Rule]) -> Node:
    """The trie of ``rules``; where one host and path is both allowed and blocked, it is blocked."""
    root = Node()
    for rule in rules:
        node = root
        for label in reversed(rule.host.split(".")):
            node = node.below.setdefault(label, Node())
        node.paths = node = node.paths or Node()
        *whole, start = rule.path.split("/")
        for segment in whole:
            node = node.below.setdefault(segment, Node())
        if start not in node.ends or rule.verdict == BLOCK:
            node.ends[start] = rule
        if len(start) not in node.sizes:
            node.sizes = sorted([*node.sizes, len(start)], reverse=True)
    return root


def longest_match(trie: Node, host: str, path: str) -> Rule | None:
    """The deepest rule that fits, if any."""
    hosts, node = [], trie
    for label in reversed(host.split(".")):
        node = node.below.get(label)
        if node is None:
            break
        if node.paths:
            hosts.append(node.paths)
    segments = path.split("/")
    for node in reversed(hosts):
        found = None
        for segment in segments:
            found = node.rule_for(segment) or found
            node = node.below.get(segment)
            if node is None:
                break
        if found:
            return found
    return None


def host_and_path(url: Column) -> tuple[Column, Column]:
    """The lower-case host, with any user and port, and the path of an address.

    Both are empty for a null address and for one without ``://``.
    """
    def part(group: int) -> Column:
        return F.coalesce(F.regexp_extract(url, "://([^/?#]*)([^?#]*)", group), F.lit(""))

    capitals = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
    return F.translate(part(1), capitals, capitals.lower()), part(2)


def _parts(rules: Sequence[Rule], size: int) -> list[list[Rule]]:
    """The rules in parts of at most ``size`` characters, or of a single longer rule."""
    parts, room = [[]], size
    for rule in rules:
        length = len(str(rule))
        if length > room and parts[-1]:
            parts.append([])
            room = size
        parts[-1].append(rule)
        room -= length
    return parts


def judge_urls(pages: DataFrame, rules: Sequence[Rule] = DEFAULT_RULES, default: str = ALLOW,
               url: str = "url", trie_chars: int = TRIE_CHARS) -> DataFrame:
    """Add ``host, path, rule, verdict`` to every row.

    ``rule`` is the text of the rule that decides, or null; then the verdict is
    ``default``.  Every Python worker holds one trie.  Rules that exceed
    ``trie_chars`` are dealt to several tries: the addresses pass them one after
    the other, saved in between, and the deepest rule of all decides.  A new
    column whose name is taken is lengthened by "_".
    """
    if wrong := {rule.verdict for rule in rules} - {ALLOW, BLOCK}:
        raise ValueError(f"verdicts are {ALLOW} or {BLOCK}, not {', '.join(map(repr, sorted(wrong)))}")
    spark = pages.sparkSession
    ship_package(spark)
    names = []
    out = pages
    host, path = host_and_path(F.col(url))
    for name, value in (("host", host), ("path", path), ("rule", F.lit(None).cast("string")), ("verdict", F.lit(default))):
        names.append(free_name(out, name))
        out = out.withColumn(names[-1], value)
    schema, columns = out.schema, out.columns

    def judge(trie):
        def run(batches):
            for batch in slices(batches, 4096):
                values = {name: batch.column(columns.index(name)).to_pylist() for name in names}
                verdicts, texts = [], []
                for host, path, rule, verdict in zip(*values.values()):
                    found = longest_match(trie.value, host, path)
                    if found and (rule is None or _beats(found, rule, verdict)):
                        rule, verdict = str(found), found.verdict
                    texts.append(rule)
                    verdicts.append(verdict)
                yield pa.RecordBatch.from_arrays(
                    [*batch.columns[:-2], pa.array(texts, pa.string()), pa.array(verdicts, pa.string())], names=columns)
        return run

    for number, part in enumerate(_parts(rules, trie_chars)):
        if number:
            out = save(out, "judged-urls")
        out = out.mapInArrow(judge(spark.sparkContext.broadcast(build_trie(part))), schema)
    return out


def _beats(found: Rule, rule: str, verdict: str) -> bool:
    """Whether a rule is deeper than the best of another trie; both fit the same address."""
    host = rule.partition("/")[0]
    depth = lambda name, text: (name.count("."), len(text))
    mine, other = depth(found.host, str(found)), depth(host, rule)
    return mine > other or (mine == other and found.verdict == BLOCK != verdict)


def judged_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Host, path, deciding rule and verdict of every page in a folder of tables."""
    pages = spark.read.parquet(f"{tables_dir}/pages.parquet").select(F.col("page_id").cast("long"), "url")
    return judge_urls(pages).select("page_id", "host", "path", "rule", "verdict")
