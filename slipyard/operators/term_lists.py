"""Searching for many terms at once, and suggesting stored names for misspelled ones.

Comparing every term with every note grows with the product of both.  Here notes are first
reduced to their distinct values, and terms meet only values that share a rare piece of text:

* **Search list.**  Values are indexed by their pieces of three characters (shorter ones for
  terms that have no more between wildcards).  A term looks up the one of its pieces that the
  fewest values hold, then LIKE decides.
* **Suggestions.**  A name at most two edits from a stored one leaves one third of it whole,
  moved by two places at most.  So stored names are indexed by their thirds, and typed names
  look up what they have at those places; the edit distance decides.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from slipyard.functions.text import canonical_name, strip_ws
from slipyard.operators.search import latest_order
from slipyard.session import stored

PIECE = 3
EDITS = 2


def searches(submissions: DataFrame) -> DataFrame:
    """The distinct (field, term) to search for: typed suppliers and numbers, stripped and lower-cased."""
    term = lambda field, column: F.struct(F.lit(field).alias("field"), F.lower(strip_ws(column)).alias("term"))
    both = F.array(term("supplier", "supplier_name"), term("number", "note_number"))
    return submissions.select(F.inline(both)).where(F.length("term") > 0).distinct()


def _pieces(text: Column, size: Column) -> Column:
    """All pieces of ``size`` characters; for size 0 the empty one, which every text holds."""
    return (F.when(size == 0, F.array(F.lit("")))
            .when(F.length(text) >= size, F.transform(F.sequence(F.lit(1), F.length(text) - size + 1),
                                                      lambda i: F.substring(text, i, size)))
            .otherwise(F.array()))


def with_pieces(terms: DataFrame) -> DataFrame:
    """The valid terms with their LIKE pattern and the pieces that every match must hold."""
    pattern = F.concat(F.lit("%"), F.col("term"), F.lit("%"))
    # A backslash may stand before a wildcard or another backslash only.
    valid = ~F.contains(F.regexp_replace(pattern, r"\\[%_\\]", ""), F.lit("\\"))
    plain = F.transform(F.regexp_extract_all(pattern, F.lit(r"((?:\\[%_\\]|[^%_\\])+)"), F.lit(1)),
                        lambda run: F.regexp_replace(run, r"\\(.)", "$1"))
    longest = F.coalesce(F.array_max(F.transform("plain", F.length)), F.lit(0))
    sized = terms.where(valid).withColumn("pattern", pattern).withColumn("plain", plain).withColumn(
        "size", F.least(longest, F.lit(PIECE)))
    size = F.col("size")
    pieces = F.when(size == 0, F.array(F.lit(""))).otherwise(F.flatten(F.transform("plain", lambda run: _pieces(run, size))))
    return sized.select("field", "term", "pattern", "size", F.array_distinct(pieces).alias("pieces"))


def search_list(terms: DataFrame, notes: DataFrame, limit: int = 50) -> DataFrame:
    """The latest ``limit`` notes that each (field, term) matches, ranked from 1, and the number of all.

    Terms are LIKE patterns, as in :func:`slipyard.operators.search.filter_notes`; an invalid
    one matches nothing.  A term without a match has one row of rank 0.
    """
    value = lambda field, column: F.struct(F.lit(field).alias("field"), F.lower(column).alias("value"))
    rows = notes.select("note_id", "entered_at", F.inline(F.array(value("supplier", "supplier_name"), value("number", "note_number"))))
    values = stored(rows.groupBy("field", "value").agg(F.count("*").alias("notes")), "distinct-values")
    asked = stored(with_pieces(terms), "searched-pieces")
    sizes = [r["size"] for r in asked.select("size").distinct().collect()]
    index = stored(values.select("field", "value", F.explode(F.array_distinct(F.concat(
        F.array().cast("array<string>"), *[_pieces(F.col("value"), F.lit(n)) for n in sizes]))).alias("piece")), "value-pieces")
    common = index.groupBy("field", "piece").agg(F.count("*").alias("values"))
    rarest = (asked.select("field", "term", "pattern", F.explode("pieces").alias("piece")).join(common, ["field", "piece"], "left")
              .groupBy("field", "term", "pattern").agg(F.min_by("piece", F.struct(F.coalesce("values", F.lit(0)), "piece")).alias("piece")))
    matched = stored(rarest.join(index, ["field", "piece"]).where(F.like("value", F.col("pattern")))
                     .select("field", "term", "value"), "matched-values")
    counts = matched.join(values, ["field", "value"]).groupBy("field", "term").agg(F.sum("notes").alias("matches"))
    # Only a value's latest notes can be among a term's latest ones.
    place = lambda *keys: F.row_number().over(Window.partitionBy(*keys).orderBy(*latest_order()))
    latest = rows.withColumn("place", place("field", "value")).where(F.col("place") <= limit).drop("place")
    found = (matched.join(latest, ["field", "value"]).withColumn("rank", place("field", "term"))
             .where(F.col("rank") <= limit).join(counts, ["field", "term"]))
    return terms.join(found, ["field", "term"], "left").select(
        "field", "term", F.coalesce("rank", F.lit(0)).alias("rank"), "note_id", F.coalesce("matches", F.lit(0)).alias("matches"))


def suggest_names(typed: DataFrame, notes: DataFrame) -> DataFrame:
    """For each ``supplier_name`` typed, the stored name at the smallest distance, of two edits at most.

    Distances are taken between canonical forms, so case, accents and spacing don't count.
    Ties go to the name that most notes carry, then to the smallest.
    """
    names = stored(typed.select(strip_ws("supplier_name").alias("supplier_name")).where(F.length("supplier_name") > 0)
                   .distinct().withColumn("form", canonical_name("supplier_name")), "typed-names")
    carried = (notes.groupBy("supplier_name").agg(F.count("*").alias("notes"))
               .withColumn("known", canonical_name("supplier_name")).where("known is not null"))
    best = stored(carried.groupBy("known").agg(
        F.min(F.struct((-F.col("notes")).alias("less"), "supplier_name")).alias("best")), "known-names")

    parts = EDITS + 1
    part = F.explode(F.sequence(F.lit(0), F.lit(EDITS))).alias("part")
    start, end = (F.floor((F.col("part") + k) * F.col("length") / parts).cast("int") for k in (0, 1))
    index = best.select("known", F.length("known").alias("length"), part).withColumn(
        "piece", F.substring("known", start + 1, end - start))
    near = lambda center: F.sequence(center - EDITS, center + EDITS)
    at = F.filter(near(start), lambda i: (i >= 0) & (i + end - start <= F.length("form")))
    asked = (names.select("form").distinct().select("form", F.explode(near(F.length("form"))).alias("length"))
             .where("length >= 0").select("*", part)
             .select("form", "length", "part", F.explode(at).alias("at"))
             .select("form", "length", "part", F.substring("form", F.col("at") + 1, end - start).alias("piece")).distinct())
    distance = F.levenshtein("form", "known", EDITS)
    pairs = (asked.join(index, ["length", "part", "piece"]).select("form", "known").distinct()
             .withColumn("distance", distance).where("distance >= 0"))
    chosen = pairs.join(best, "known").groupBy("form").agg(
        F.min(F.struct("distance", "best.less", "best.supplier_name")).alias("found"))
    return names.join(chosen, "form", "left").select(
        "supplier_name", F.col("found.supplier_name").alias("suggestion"), F.col("found.distance").alias("distance"))
