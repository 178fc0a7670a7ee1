"""Accept or reject web addresses by rules, and where no rule speaks, by how they are spelt.

Two language models over characters learn the spelling of addresses that the
rules allow and of those that they block.  An address is judged by the
difference of its log-likelihoods under both, per character.

The models are of variable order: a character is predicted from the longest
text before it, of up to ``DEPTH`` characters, that is common enough in
either class.  That bounds the models whatever the number of addresses, so
that they can be sent to every executor.
"""

from __future__ import annotations

import string
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from blotter.llm.frames import cut_lineage

#: Characters that the models tell apart; ``~`` stands for all others.
ALPHABET = string.ascii_lowercase + string.digits + string.punctuation
#: The longest text that a prediction looks back on.
DEPTH = 4
#: A text is looked back on if it stands before one in so many characters of a class: at most twice as many texts of each length, with a row for each character.
COMMON = 2000
#: One in so many addresses under a rule sets the threshold instead of teaching the models.
HELD_OUT = 5

#: Stands before the first character.
_START = " " * DEPTH


@dataclass(frozen=True)
class Rule:
    """``verdict`` (allow or block) for a host with its subdomains, on paths that start with ``path``."""

    verdict: str
    host: str
    path: str = "/"

    def fits(self, host: Column, path: Column) -> Column:
        return ((host == self.host) | host.endswith(f".{self.host}")) & path.startswith(self.path)


def host_and_path(url: Column) -> tuple[Column, Column]:
    """The host after the first ``://``, in lower case (ASCII), and the path from there to ``?`` or ``#``; both empty without ``://``."""
    host, path = (F.coalesce(F.regexp_extract(url, "(?s)^.*?://([^/?#]*)([^?#]*)", group), F.lit("")) for group in (1, 2))
    return F.translate(host, string.ascii_uppercase, string.ascii_lowercase), path


def judge_urls(pages: DataFrame, rules: list[Rule], id_column: str = "page_id", url_column: str = "url") -> DataFrame:
    """Every page with ``host``, ``path``, ``rule``, ``verdict`` and ``score``.

    The longest rule that fits decides (of equally long ones, that with the
    longer host); its host and path are the ``rule``.  Without one, ``rule``
    is null and the verdict follows from ``score``, the address's advantage
    under the model of allowed ones, per character of host and path.  The
    threshold is as many standard deviations from the mean of allowed
    addresses as from that of blocked ones, both held out from training.

    An address without host and path has no score and is allowed, and so is
    every address if no rule, or rules of one verdict only, fit any.
    Repeated addresses are learned from once and judged alike; repeated rows
    stay.  Other columns are ignored, and an empty table gives no rows.
    """
    host, path = host_and_path(F.col(url_column).cast("string"))
    pages = pages.select(F.col(id_column).alias("page_id"), host.alias("host"), path.alias("path"))
    longest_first = sorted(rules, key=lambda rule: (len(rule.host + rule.path), len(rule.host)), reverse=True)
    found = [F.when(r.fits(F.col("host"), F.col("path")), F.struct(F.lit(r.host + r.path).alias("rule"), F.lit(r.verdict).alias("verdict"))) for r in longest_first]
    spelling = F.regexp_replace(F.lower(F.concat("host", "path")), "[^!-}]", "~")
    pages = pages.withColumns({"found": F.coalesce(*found), "text": spelling}).select("page_id", "host", "path", "found.*", "text")

    texts = pages.groupBy("text").agg(F.first("verdict").alias("verdict")).where("text <> ''")
    held_out = F.crc32(F.col("text").cast("binary")) % HELD_OUT == 0
    model = spelling_model(texts.where(F.col("verdict").isNotNull() & ~held_out))
    scores = cut_lineage(score_texts(texts.where(F.col("verdict").isNull() | held_out), model))
    threshold = _threshold(scores)

    unruled = pages.where("rule is null").drop("verdict").join(scores.where("verdict is null").select("text", "score"), "text", "left")
    verdict = F.when(F.col("score") < threshold, "block").otherwise("allow")
    ruled = pages.where("rule is not null").withColumn("score", F.lit(None).cast("double"))
    columns = ["page_id", "host", "path", "rule", "verdict", "score"]
    return ruled.select(*columns).union(unruled.withColumn("verdict", verdict).select(*columns))


def spelling_model(texts: DataFrame) -> DataFrame:
    """Both models learned from ``text`` with ``verdict``, a row for each common text of up to ``DEPTH`` characters and each that may follow.

    ``gram`` is the text and the next character; ``allow`` and ``block`` are
    the chances of that character in each class.  Counts are smoothed by the
    chances after the text without its first character, the more so the more
    different characters followed (Witten and Bell's method), down to equal
    chances for all characters.  The chances after each text sum to 1.
    """
    classes = ("allow", "block")
    windows = texts.select("verdict", F.explode(_windows(DEPTH + 1)).alias("window"))
    windows = windows.groupBy("window").agg(*(F.count_if(F.col("verdict") == name).alias(name) for name in classes))
    grams = windows.select(F.explode(F.expr(f"transform(sequence(1, {DEPTH + 1}), size -> right(window, size))")).alias("gram"), *classes)
    counts = cut_lineage(grams.groupBy("gram").agg(*(F.sum(name).alias(name) for name in classes)))
    totals = counts.where("length(gram) = 1").agg(*(F.coalesce(F.sum(name), F.lit(0)) for name in classes)).first()

    levels: list[DataFrame] = []
    for depth in range(DEPTH + 1):
        seen = counts.where(F.length("gram") == depth + 1)
        before = seen.groupBy(F.left("gram", F.lit(depth)).alias("before")).agg(
            *(F.sum(name).alias(f"{name}_all") for name in classes), *(F.count_if(F.col(name) > 0).alias(f"{name}_kinds") for name in classes)
        )
        common = reduce(Column.__or__, (F.col(f"{name}_all") * COMMON >= max(total, 1) for name, total in zip(classes, totals)))
        level = before.where(common).withColumn("next", F.explode(F.array(*map(F.lit, ALPHABET)))).withColumn("gram", F.concat("before", "next"))
        level = level.join(seen, "gram", "left")
        if levels:
            shorter = levels[-1].select(F.col("gram").alias("shorter"), *(F.col(name).alias(f"{name}_shorter") for name in classes))
            level = level.withColumn("shorter", F.right("gram", F.lit(depth))).join(shorter, "shorter")
        else:
            level = level.withColumns({f"{name}_shorter": F.lit(1 / len(ALPHABET)) for name in classes})
        levels.append(cut_lineage(level.select("gram", *(_smoothed(name).alias(name) for name in classes))))
    return reduce(DataFrame.union, levels)


def score_texts(texts: DataFrame, model: DataFrame) -> DataFrame:
    """Each distinct ``text`` with its ``verdict`` and ``score``: the mean log-ratio of its characters' chances among allowed and blocked ones."""
    advantage = model.select("gram", (F.log("allow") - F.log("block")).alias("advantage"))
    letters = texts.withColumn("window", F.explode(_windows(DEPTH + 1)))
    sizes = range(DEPTH + 1, 0, -1)
    for size in sizes:
        found = advantage.select(F.col("gram").alias(f"gram_{size}"), F.col("advantage").alias(f"advantage_{size}"))
        # The model's size is bounded by COMMON.
        letters = letters.join(F.broadcast(found), F.right("window", F.lit(size)) == F.col(f"gram_{size}"), "left")
    longest = F.coalesce(*(F.col(f"advantage_{size}") for size in sizes), F.lit(0.0))
    return letters.groupBy("text").agg(F.first("verdict").alias("verdict"), F.avg(longest).alias("score"))


def _windows(size: int) -> Column:
    """For every character of ``text``, the ``size`` characters that end with it."""
    return F.regexp_extract_all(F.concat(F.lit(_START), "text"), F.lit(f"(?=(.{{{size}}}))"), F.lit(1))


def _smoothed(name: str) -> Column:
    seen, kinds, everything = F.coalesce(name, F.lit(0)), F.col(f"{name}_kinds"), F.col(f"{name}_all")
    shorter = F.col(f"{name}_shorter")
    return F.when(everything > 0, (seen + kinds * shorter) / (everything + kinds)).otherwise(shorter)


def _threshold(scores: DataFrame) -> float:
    found = {row["verdict"]: row for row in scores.where("verdict is not null").groupBy("verdict").agg(F.avg("score").alias("mean"), F.stddev_pop("score").alias("spread")).collect()}
    if len(found) < 2:
        return float("-inf")
    allow, block = found["allow"], found["block"]
    spread = allow["spread"] + block["spread"]
    share = allow["spread"] / spread if spread else 0.5
    return allow["mean"] + share * (block["mean"] - allow["mean"])
