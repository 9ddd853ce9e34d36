"""Customers entered several times, under other keys or with slightly different names."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillroll.operators.links import linked_groups
from tillroll.sources.store import written

MAX_EDITS = 2


def plain_name(name: Column) -> Column:
    """Lower case, without outer white space, inner runs of it as one space."""
    return F.trim(F.regexp_replace(F.lower(name), r"\s+", " "))


def _pieces(names: DataFrame, shorter: int, shifts: range, edits: int) -> DataFrame:
    """Each of the pieces into which a name ``shorter`` characters shorter would be cut, read from
    ``name`` at its own place moved by each of ``shifts``: ``place``, a hash of the piece and where it
    belongs, and the ``id`` of the name."""
    moves = ", ".join(f"struct({i} AS piece, {k} AS moved)" for i in range(edits + 1) for k in shifts)
    cut = names.withColumn("length", F.length("name") - shorter).where("length >= 0").withColumn("move", F.explode(F.expr(f"array({moves})")))
    cut = cut.withColumn("step", F.expr(f"length div {edits + 1}")).select(
        "*",
        F.expr("move.piece * step + move.moved").alias("start"),
        F.expr(f"IF(move.piece = {edits}, length - {edits} * step, step)").alias("size"),
    )
    inside = cut.where("start >= 0 AND start + size <= length(name)")
    return inside.select(F.expr("xxhash64(birthday, country, length, move.piece, substring(name, start + 1, size))").alias("place"), "id")


def similar_names(names: DataFrame, edits: int = MAX_EDITS) -> DataFrame:
    """``a, b``: keys of ``names`` (``birthday, country, name, first_key``) with equal birthday and
    country and names at most ``edits`` edits apart.

    A name is cut into one piece more than there may be edits, so one piece stands unchanged in
    every similar name. Edits before it move it, and those after it must make up for the rest of
    the difference in length, which leaves few places to look. Only names that share a piece are
    compared, however many customers share a birthday.
    """
    known = names.withColumn("id", F.xxhash64("birthday", "country", "name"))
    index, looked = _pieces(known, 0, range(1), edits), None
    for longer in range(edits + 1):
        found = _pieces(known, longer, range(-((edits - longer) // 2), (edits + longer) // 2 + 1), edits)
        looked = found if looked is None else looked.union(found)
    # Only hashes are listed and matched. The names of a match are fetched and compared in full, so
    # different pieces or names with one hash link nobody.
    # The lists are merged, since each is many times longer than the names it is judged by.
    matches = index.join(looked.withColumnRenamed("id", "other_id").hint("merge"), "place").where("id <> other_id").select("id", "other_id").distinct()
    others = known.select(F.col("id").alias("other_id"), *[F.col(c).alias(f"other_{c}") for c in names.columns])
    pairs = matches.join(known, "id").join(others, "other_id").where("birthday = other_birthday AND country = other_country")
    apart = F.levenshtein("name", "other_name", edits)
    once = (F.length("name") < F.length("other_name")) | (F.col("name") < F.col("other_name"))
    return pairs.where(once & (apart >= 0)).select(F.col("first_key").alias("a"), F.col("other_first_key").alias("b"))


def customer_identities(customers: DataFrame, edits: int = MAX_EDITS) -> DataFrame:
    """``customer_key, person_key, keys``: one row per key; ``person_key`` is the smallest key of the
    person and ``keys`` how many keys the person has.

    Rows belong to one person if they share a key, or a birthday, a country and, up to
    ``edits`` edits, a name; and so on from there. A NULL birthday, country or name matches nothing.
    """
    rows = customers.where("customer_key IS NOT NULL").select("customer_key", "birthday", "country", plain_name(F.col("name")).alias("name"))
    named = rows.where("birthday IS NOT NULL AND country IS NOT NULL AND name IS NOT NULL").distinct()
    who = ["birthday", "country", "name"]
    names = written(named.groupBy(*who).agg(F.min("customer_key").alias("first_key")), "names")
    same = named.join(names, who).select(F.col("first_key").alias("a"), F.col("customer_key").alias("b"))
    groups = linked_groups(same.union(similar_names(names, edits)))
    keys = rows.select("customer_key").distinct().join(groups.withColumnRenamed("node", "customer_key"), "customer_key", "left")
    people = keys.select("customer_key", F.coalesce("label", "customer_key").alias("person_key"))
    return people.join(people.groupBy("person_key").agg(F.count("*").alias("keys")), "person_key").select("customer_key", "person_key", "keys")
