"""Employee records with nearly equal names, to find people who are registered twice."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, functions as F

from rollcall.sources.staging import stored

#: Common pieces that names are looked up by at once.
TOGETHER = 3

#: Names with more pieces are looked up by single ones.
LONG_NAME = 30


def name_pieces(name: Column) -> Column:
    """The distinct runs of three successive characters; a shorter name is one piece."""
    starts = F.sequence(F.lit(1), F.greatest(F.char_length(name) - 2, F.lit(1)))
    return F.array_distinct(F.transform(starts, lambda start: F.substring(name, start, F.lit(3))))


def _filed(ordered: DataFrame, min_similarity: float) -> DataFrame:
    """Each name under the pieces, alone or three together, by which it can meet similar names.

    ``last`` is the place of the last of these pieces in the name's own order.
    """
    reach = lambda together: F.least(F.col("n") - F.col("fewest") + together, F.col("n")).cast("int")
    single = (ordered.where((F.col("fewest") < TOGETHER) | (F.col("n") >= LONG_NAME * min_similarity - 1e-9))
              .select("*", F.explode(F.sequence(F.lit(1), reach(1))).alias("last"))
              .select("*", F.lit(1).alias("together"), F.xxhash64(F.element_at("pieces", F.col("last"))).alias("filed")))
    three = (ordered.where((F.col("n") >= TOGETHER) & (F.col("n") <= LONG_NAME)).withColumn("reach", reach(TOGETHER))
             .select("*", F.explode(F.expr("sequence(1, reach - 2)")).alias("i"))
             .select("*", F.explode(F.expr("sequence(i + 1, reach - 1)")).alias("j"))
             .select("*", F.explode(F.expr("sequence(j + 1, reach)")).alias("last"))
             .select(*ordered.columns, "last", F.lit(TOGETHER).alias("together"),
                     F.xxhash64(*(F.element_at("pieces", F.col(at)) for at in ("i", "j", "last"))).alias("filed")))
    return single.unionByName(three)


def similar_names(names: DataFrame, min_similarity: float) -> DataFrame:
    """Pairs ``name_1`` < ``name_2`` of distinct names by the share of pieces that both have.

    Names with n and m pieces can only be similar if they have a certain number in common.
    If each name's pieces are put in one order, the first of the common ones must then be
    near the front of both. One piece is common to ever more names as these grow in number,
    so names meet where the first three common pieces agree, with the rarest pieces first.
    Single pieces serve names too short to have three in common, and very long ones, which
    have too many threes.
    """
    pieces = names.select("name", name_pieces(F.col("name")).alias("pieces"))
    each = pieces.select("name", F.explode("pieces").alias("piece"))
    ordered = (each.join(each.groupBy("piece").agg(F.count(F.lit(1)).alias("names")), "piece")
               .groupBy("name").agg(F.sort_array(F.collect_list(F.struct("names", "piece"))).alias("ranked"))
               .select("name", F.col("ranked.piece").alias("pieces"), F.size("ranked").alias("n"))
               # The small allowance keeps products such as 0.6 * 35 from being rounded up.
               .withColumn("fewest", F.ceil(F.col("n") * min_similarity - 1e-9).cast("int")))
    filed = _filed(stored(ordered, "name-pieces"), min_similarity)
    a, b = filed.alias("a"), filed.alias("b")
    longest = F.greatest("a.n", "b.n")
    together = F.when((longest > LONG_NAME) | (F.greatest("a.fewest", "b.fewest") < TOGETHER), 1).otherwise(TOGETHER)
    needed = F.ceil((F.col("a.n") + F.col("b.n")) * (min_similarity / (1 + min_similarity)) - 1e-9)
    near = ((F.col("a.together") == together) & (F.least("a.n", "b.n") >= longest * min_similarity - 1e-9)
            & (F.col("a.last") <= F.col("a.n") - needed + F.col("a.together"))
            & (F.col("b.last") <= F.col("b.n") - needed + F.col("b.together")))
    common = F.size(F.array_intersect("a.pieces", "b.pieces"))
    return (a.join(b, (F.col("a.filed") == F.col("b.filed")) & (F.col("a.together") == F.col("b.together"))
                   & (F.col("a.name") < F.col("b.name")) & near)
            .select(F.col("a.name").alias("name_1"), F.col("b.name").alias("name_2"),
                    (common / (F.col("a.n") + F.col("b.n") - common)).alias("similarity"))
            .where(F.col("similarity") >= min_similarity).distinct())


def likely_same_person(employees_dim: DataFrame, min_similarity: float = 0.6) -> DataFrame:
    """Pairs of employee records with different codes whose names are equal or nearly so.

    Also tells whether both have the same department and hire date. Names are compared
    once, however many records have them; missing and empty ones match nothing.
    """
    if not 0 < min_similarity <= 1:
        raise ValueError("min_similarity must be above 0 and at most 1")
    people = (employees_dim.where("employee_name <> ''")
              .select("employee_id", "employee_code", F.col("employee_name").alias("name"), "department", "hire_date"))
    names = people.select("name").distinct()
    same = names.select(F.col("name").alias("name_1"), F.col("name").alias("name_2"), F.lit(1.0).alias("similarity"))
    pairs = similar_names(names, min_similarity).unionByName(same)
    side = lambda k: people.select(*(F.col(c).alias(f"{c}_{k}") for c in people.columns))
    ordered = (F.col("name_1") != F.col("name_2")) | (F.col("employee_id_1") < F.col("employee_id_2"))
    equal = lambda c: F.coalesce(F.col(f"{c}_1") == F.col(f"{c}_2"), F.lit(False)).alias(f"same_{c}")
    return (pairs.join(side(1), "name_1").join(side(2), "name_2")
            .where(ordered & (F.col("employee_code_1") != F.col("employee_code_2")))
            .select(F.least("employee_id_1", "employee_id_2").alias("employee_id_1"),
                    F.greatest("employee_id_1", "employee_id_2").alias("employee_id_2"), "similarity",
                    equal("department"), equal("hire_date")))
