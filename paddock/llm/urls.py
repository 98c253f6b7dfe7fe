"""URL filters: host and path rules first, then a weighted vocabulary.

A rule for the longest matching host and path prefix decides a URL.  All other
URLs are judged by their words: Aho-Corasick finds the vocabulary's terms in
one pass, a term counts only where it stands as a word of its own, and once
however often it occurs.  A URL is blocked if its terms weigh enough together:
one strict term does alone, soft ones only in company.
"""

from __future__ import annotations

from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass

import ahocorasick
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from paddock.sources.tables import read_table

LIMIT = 5
STRICT, SOFT, FAINT = 5, 3, 2  # one, two or three of these reach the limit, and so does a soft one with a faint one

# Words that mark a kind of site by themselves.
STRICT_TERMS = """
porn porno pornhub xxx xvideos hentai camgirl camgirls camsex sexcam sexcams milf blowjob gangbang bdsm
escorts sexshop nudes upskirt onlyfans-leak
viagra cialis levitra tramadol xanax kamagra
warez keygen keygens nulled crackz serialz
online-casino onlinecasino sportsbook betting-tips casino-bonus
phishing malware ransomware botnet carding cvv-shop
"""

# Words that such sites share with a few others.
SOFT_TERMS = """
adult sex sexy erotic erotica nude naked fetish webcam escort hookup lingerie
casino casinos poker roulette blackjack slots betting bets jackpot gambling bookmaker baccarat
pills pharmacy steroids painkillers diet-pills potency
crack cracked torrent torrents serials pirated
payday replica replicas counterfeit backlinks spam
"""

# Words of advertising that mean little alone.
FAINT_TERMS = """
free cheap win winner prize bonus discount deal deals hot girls dating singles
loan loans credit crypto cash rich earn money instant guaranteed miracle unlimited download
"""


def default_terms() -> dict[str, int]:
    """The weight of each term of the built-in English vocabulary."""
    return {t: w for w, terms in ((FAINT, FAINT_TERMS), (SOFT, SOFT_TERMS), (STRICT, STRICT_TERMS)) for t in terms.split()}


def load_terms(table: DataFrame, at_most: int = 200_000) -> dict[str, int]:
    """A vocabulary from a table with the columns ``term`` and ``weight``.

    Terms are put in lower case; of repeated ones the highest weight counts.
    Empty terms and rows with a NULL are left out.  Every task holds the whole
    vocabulary, so a table of more than ``at_most`` terms is refused.
    """
    term = F.lower("term").alias("term")
    rows = table.where("term != '' and weight is not null").groupBy(term).agg(F.max("weight").cast("int").alias("weight"))
    found = rows.limit(at_most + 1).collect()
    if len(found) > at_most:
        raise ValueError(f"the vocabulary has more than {at_most} terms")
    return {r.term: r.weight for r in found}


@dataclass(frozen=True)
class Rule:
    """``action`` (allow or block) for ``host`` and its subdomains, where the path starts with ``path``."""

    action: str
    host: str
    path: str

    @property
    def text(self) -> str:
        return self.host + self.path


RULES = (
    Rule("allow", "org", "/"),
    Rule("block", "example.org", "/es/"),
    Rule("block", "example.org", "/en/1"),
    Rule("allow", "com", "/fr/"),
    Rule("block", "com", "/de/"),
)


def url_host(url: Column) -> Column:
    """What stands between the first ``://`` and the next ``/``, ``?`` or ``#``, with A-Z in lower case; else empty."""
    host = F.regexp_extract(F.coalesce(url, F.lit("")), r"(?s)^.*?://([^/?#]*)", 1)
    return F.translate(host, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def url_path(url: Column) -> Column:
    """What follows the host up to ``?``, ``#`` or the end; empty without ``://``."""
    return F.regexp_extract(F.coalesce(url, F.lit("")), r"(?s)^.*?://[^/?#]*([^?#]*)", 1)


def matching_rule(host: Column, path: Column, rules: Sequence[Rule]) -> Column:
    """The text and action of the longest rule that fits, or NULL."""
    found = F.lit(None).cast("struct<rule:string,action:string>")
    for r in sorted(rules, key=lambda r: len(r.text)):  # a longer rule wraps the shorter ones, and so wins
        fits = ((host == r.host) | host.endswith("." + r.host)) & path.startswith(r.path)
        found = F.when(fits, F.struct(F.lit(r.text).alias("rule"), F.lit(r.action).alias("action"))).otherwise(found)
    return found


def whole_terms(found: Iterator[tuple[int, str]], url: str) -> set[str]:
    """The different terms among the matches that no letter or digit adjoins."""
    seen = set()
    for end, term in found:
        start = end + 1 - len(term)
        if (start == 0 or not url[start - 1].isalnum()) and (end + 1 == len(url) or not url[end + 1].isalnum()):
            seen.add(term)
    return seen


def judge_urls(
    pages: DataFrame,
    rules: Sequence[Rule] = RULES,
    terms: Mapping[str, int] | None = None,
    limit: int = LIMIT,
    id: str = "page_id",
    url: str = "url",
) -> DataFrame:
    """One row per input row: id, ``host``, ``path``, ``rule``, ``verdict``, ``terms``, ``weight``.

    ``verdict`` is ``allow`` or ``block``: the rule's action, else ``block`` if
    the different terms in the URL weigh ``limit`` or more together.  ``terms``
    gives each term's weight (see ``load_terms``; by default a small English
    vocabulary); terms are lower case and are looked for in the whole URL in
    lower case.  The column ``terms`` lists those found, in order.  A NULL URL
    or one without ``://`` has an empty host and path, so no rule fits it; its
    text, if any, is judged by its terms.  Further columns are ignored.
    """
    kind = pages.schema[id].dataType.simpleString()
    weights = default_terms() if terms is None else dict(terms)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        automaton = ahocorasick.Automaton()
        for t in weights:
            automaton.add_word(t, t)
        automaton.make_automaton()
        for batch in batches:
            urls = [(u or "").lower() for u in batch.column(1).to_pylist()]
            found = [sorted(whole_terms(automaton.iter(u), u)) if weights else [] for u in urls]
            weight = [sum(weights[t] for t in terms) for terms in found]
            columns = [pa.array(found, pa.list_(pa.string())), pa.array(weight, pa.int64())]
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), *columns], ["id", "url", "terms", "weight"])

    counted = pages.select(F.col(id).alias("id"), F.col(url).alias("url")).mapInArrow(
        run, f"id {kind}, url string, terms array<string>, weight long"
    )
    split = counted.withColumns({"host": url_host(F.col("url")), "path": url_path(F.col("url"))})
    by_terms = F.when(F.col("weight") >= limit, "block").otherwise("allow")
    return split.withColumn("found", matching_rule(F.col("host"), F.col("path"), rules)).select(
        F.col("id").alias(id),
        "host",
        "path",
        F.col("found.rule").alias("rule"),
        F.coalesce("found.action", by_terms).alias("verdict"),
        "terms",
        "weight",
    )


def page_verdicts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """A verdict on the URL of every page."""
    return judge_urls(read_table(spark, sf_dir, "pages"))
