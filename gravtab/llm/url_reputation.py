"""Web pages filtered by url rules and by the reputation of their host.

Rules decide the urls they fit. Every other page is judged by its host's
record: the share of good pages among those labelled. A host with few labels
says little, so its record is shrunk towards its registered domain, the
domain towards its suffix and the suffix towards all pages. How strongly
comes from the data (empirical Bayes with beta-binomial groups). A page is
blocked if even the upper posterior bound of its host's good share is low.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from gravtab.llm.corpus import read_documents, url_host, url_path
from gravtab.llm.page_text import page_lines
from gravtab.session import store_table
from gravtab.sources.tables import read_table

# (host and path, verdict)
RULES = (("net/", "block"), ("example.net/en/", "allow"),
         ("example.com/de/", "block"), ("org/fr/", "allow"))

LEAST_GOOD = 0.5
DEVIATIONS = 1.645
# Markup, scripts and entities are no text; a page is bad if more than so many
# of its characters are such marks.
MARKUP = r"(?is)<(script|style)\b.*?</\1>|<!--.*?-->|<[^>]*>|&(lt|gt|nbsp|quot|#\d+);"
MARKS = r"[#*$%&|!]"
MOST_MARKS = 0.03


def matching_rule(host: Column, path: Column, rules: Sequence[tuple[str, str]] = RULES) -> Column:
    """The longest rule that fits, as struct(rule, verdict), else NULL.

    A rule fits its host and all subdomains if the path starts with its path.
    """
    found = F.lit(None)
    for rule, verdict in sorted(rules, key=lambda r: (len(r[0]), r[0])):
        name, slash, start = rule.partition("/")
        fits = ((host == name) | host.endswith("." + name)) & path.startswith(slash + start)
        found = F.when(fits, F.struct(F.lit(rule).alias("rule"), F.lit(verdict).alias("verdict"))).otherwise(found)
    return found


def readable(html: str | Column) -> Column:
    """1 if the visible text is mostly words, 0 if it is full of marks, NULL
    for a page without text."""
    text = F.regexp_replace(html, MARKUP, " ")
    size = F.length(F.regexp_replace(text, r"\s+", ""))
    marks = F.regexp_count(text, F.lit(MARKS))
    return F.when(size > 0, (marks <= MOST_MARKS * size).cast("int"))


def letters_key(text: str | Column) -> Column:
    """A hash of all letters of a text in order, NULL without letters."""
    letters = F.regexp_replace(text, r"\P{L}+", "")
    return F.when(letters != "", F.xxhash64(letters))


def _carried_texts(pages: DataFrame) -> DataFrame:
    """host, readable, and the text of each page as ``whole`` and, without its
    first line (the heading), as ``body``."""
    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lines = [page_lines(html)[0] for html in batch.column("html").to_pylist()]
            yield pa.RecordBatch.from_arrays(
                [batch.column("host"), batch.column("readable"),
                 *[pa.array(["\n".join(part[first:]) for part in lines], pa.string()) for first in (0, 1)]],
                names=["host", "readable", "whole", "body"])

    return (pages.select(url_host("url").alias("host"), readable("html").alias("readable"), "html")
            .mapInArrow(read, "host string, readable int, whole string, body string"))


def page_outcomes(pages: DataFrame, docs: DataFrame, labels: DataFrame) -> DataFrame:
    """host and good for every page: the quality label of the document whose
    text it carries, or else whether its own text is readable.

    A page carries a document if all letters of its main text, with or without
    the heading, are those of the document. Texts whose labels contradict each
    other count as unlabelled. NULL and empty texts match nothing; repeated
    rows count each for itself.
    """
    known = store_table(
        docs.select("doc_id", letters_key("text").alias("key")).where("key is not null")
        .join(labels.where("quality is not null").select("doc_id", "quality"), "doc_id")
        .groupBy("key").agg(F.min("quality").alias("label"), F.max("quality").alias("_most"))
        .where(F.col("label") == F.col("_most")).drop("_most"), "labelled-texts")
    found = _carried_texts(pages).select("host", "readable", letters_key("whole").alias("whole"),
                                         letters_key("body").alias("body"))
    for part in ("body", "whole"):
        found = found.join(known.select(F.col("key").alias(part), F.col("label").alias(part + "_label")), part, "left")
    return found.select("host", F.coalesce(F.col("body_label").cast("int"), F.col("whole_label").cast("int"),
                                           "readable").alias("good"))


def host_reputation(outcomes: DataFrame, deviations: float = DEVIATIONS) -> DataFrame:
    """Per host: labelled pages, good ones, posterior mean and upper bound of
    the good share.

    ``outcomes`` has host and good (1, 0, or NULL for unlabelled pages). The
    registered domain is the last two labels of the host, the suffix the last
    one. Hosts without labels get the estimate of their domain, and so on up;
    without any label the share is taken as one half.
    """
    counts = store_table(outcomes.groupBy("host").agg(
        F.count("good").alias("n"), F.coalesce(F.sum("good"), F.lit(0)).alias("good"))
        .withColumn("domain", F.substring_index("host", ".", -2))
        .withColumn("suffix", F.substring_index("host", ".", -1)), "hosts")
    total = counts.agg(F.sum("n").alias("n"), F.sum("good").alias("good")).first()
    mean = ((total.good or 0) + 1) / ((total.n or 0) + 2)

    groups = counts.groupBy("suffix").agg(F.sum("n").alias("n"), F.sum("good").alias("good"))
    suffixes = _shrunk(groups.withColumn("above", F.lit(mean)))
    groups = counts.groupBy("suffix", "domain").agg(F.sum("n").alias("n"), F.sum("good").alias("good"))
    domains = _shrunk(groups.join(suffixes.select("suffix", F.col("mean").alias("above")), "suffix"))
    hosts = _shrunk(counts.join(domains.select("domain", F.col("mean").alias("above")), "domain"))
    spread = F.sqrt(F.col("mean") * (1 - F.col("mean")) / (F.col("n") + F.col("strength") + 1))
    return hosts.select("host", "n", "good", "mean",
                        F.least(F.col("mean") + deviations * spread, F.lit(1.0)).alias("upper"))


def _shrunk(groups: DataFrame) -> DataFrame:
    """Add the posterior ``mean`` of each group's good share, given the mean
    ``above`` it, and the prior's ``strength`` in pages.

    The strength follows from how far the groups' shares lie from the mean
    above them beyond what chance explains (method of moments).
    """
    n, chance = F.col("n"), F.col("above") * (1 - F.col("above"))
    apart = F.pow(F.col("good") / n - F.col("above"), 2) - chance / n
    found = groups.where(n > 1).agg(F.sum(apart).alias("apart"),
                                    F.sum(chance * (1 - 1 / n)).alias("most")).first()
    alike = min(max((found.apart or 0.0) / (found.most or 1.0), 0.001), 0.999)
    strength = (1 - alike) / alike
    return (groups.withColumn("strength", F.lit(strength))
            .withColumn("mean", (F.col("good") + strength * F.col("above")) / (n + strength)))


def judge_urls(pages: DataFrame, reputation: DataFrame, rules: Sequence[tuple[str, str]] = RULES,
               least_good: float = LEAST_GOOD) -> DataFrame:
    """page_id, host, path, rule, verdict (allow or block), good_share and
    upper_bound for every page.

    Hosts without a record are allowed. Repeated rows are judged each for
    itself.
    """
    parts = pages.select("page_id", url_host("url").alias("host"), url_path("url").alias("path"))
    judged = parts.withColumn("_rule", matching_rule(F.col("host"), F.col("path"), rules))
    record = reputation.select("host", F.col("mean").alias("good_share"), F.col("upper").alias("upper_bound"))
    by_host = F.when(F.col("upper_bound") < least_good, "block").otherwise("allow")
    return (judged.join(record, "host", "left")
            .select("page_id", "host", "path", F.col("_rule.rule").alias("rule"),
                    F.coalesce(F.col("_rule.verdict"), by_host).alias("verdict"),
                    "good_share", "upper_bound"))


def page_verdicts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Verdicts on the urls of all pages, from the labels of their texts."""
    pages = read_table(spark, base_dir, "pages")
    outcomes = page_outcomes(pages, read_documents(spark, base_dir), read_table(spark, base_dir, "labels"))
    return judge_urls(pages, host_reputation(outcomes))
