"""All load rules that rejected files break, for telling their senders.

The load itself stops at the first broken rule of a file. Here every rule is held against
all distinct lines of each rejected file, with the star as it was at the file's turn: the
stored star and what earlier accepted files have added.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from natalstar.operators.load import GRAIN_NO, NAME_GRAIN, NAMES, LoadResult, file_no, open_names, possible_clashes
from natalstar.operators.members import stored_names
from natalstar.sources.tables import Star


def _name_rules(names: DataFrame, members: DataFrame) -> DataFrame:
    """``names`` of rejected files with their key at the file's turn and the name rule they break."""
    known = members.select("kind", "name", F.col("key").alias("_known"), "since")
    taken = members.select("kind", F.col("key").alias("code"), F.col("since").alias("_taken"))
    found = names.join(known, ["kind", "name"], "left").join(taken, ["kind", "code"], "left").withColumn(
        "_known", F.when(F.col("since") < F.col("seq"), F.col("_known")))
    new = F.col("_known").isNull()
    claims = F.count_if(new).over(Window.partitionBy("seq", "kind", "code"))
    in_use = ~F.col("valid") | F.coalesce(F.col("_taken") < F.col("seq"), F.lit(False)) | (claims > 1)
    reason = F.when(new & F.col("code").isNull(), "new_name_without_code").when(new & in_use, "code_in_use")
    return found.withColumn("reason", reason).select(
        "seq", "kind", "name", "reason", F.when(F.col("reason").isNull(), F.coalesce("_known", "code")).alias("key"))


def broken_rules(star: Star, result: LoadResult) -> DataFrame:
    """``source_file`` and ``reason`` for every rule that a rejected file breaks.

    ``result`` is the outcome of loading files onto ``star``. The rules on grains leave out
    lines with a NULL in the grain and names whose code is in use. Keys are unique, so lines
    with names that pass share a grain exactly when they share its names.
    """
    rejected = result.files.where("NOT accepted").select("file", "seq")
    rows = result.rows.withColumn("file", file_no()).join(rejected, "file")
    dims = {"s": (star.state_dim, "state"), "e": (star.education_dim, "education")}
    stored = {k: stored_names(dim, kind) for k, (dim, kind) in dims.items()}
    used = {k: dim.select(F.col(f"{kind}_id").alias("code")).distinct() for k, (dim, kind) in dims.items()}
    parts = [open_names(result.rows, rejected, stored[k], used[k], k, name, code) for k, name, code in NAMES]
    own = parts[0].unionByName(parts[1]).cache()
    names = _name_rules(own, result.members).cache()

    faults = F.filter(F.array(*[F.when(F.col(f"_{r}"), F.lit(r)) for r in ("null_key", "too_long", "non_finite")]), lambda r: r.isNotNull())
    shared = result.shared.join(result.files, "file")
    # The earliest accepted file with a grain has stored it.
    loaded = shared.where("accepted AND contested").groupBy(*GRAIN_NO).agg(F.min("seq").alias("since"))
    again = result.shared.where("repeated").join(rejected.select("file"), "file", "left_semi").select("file", "line_no").distinct()
    repeated = rows.where("NOT _null_key").join(again, ["file", "line_no"]).select("seq", "sname", "ename")
    # Stored facts without members are met under the keys that names had at the file's turn.
    added = result.members.select("kind", "name", F.col("key").alias("code"), F.lit(True).alias("valid"))
    met = rows.join(possible_clashes(star, own.select("kind", "name", "code", "valid").unionByName(added), stored, used), NAME_GRAIN)
    for kind, name, key in (("s", "sname", "state_id"), ("e", "ename", "education_id")):
        mine = names.where(F.col("kind") == kind).select("seq", F.col("name").alias(name), F.col("key").alias("_key"), F.col("reason").alias("_reason"))
        repeated = repeated.join(mine, ["seq", name], "left").where("_reason IS NULL").drop("_key", "_reason")
        met = met.join(mine, ["seq", name], "left").where(F.col(f"{kind}_known") | (F.col("_key") == F.col(key))).drop("_key", "_reason")
    found = [
        rows.select("seq", F.explode(faults).alias("reason")),
        names.where("reason IS NOT NULL").select("seq", "reason"),
        repeated.select("seq", F.lit("repeated_grain")),
        shared.where("stored AND NOT accepted").select("seq", F.lit("grain_exists")),
        shared.where("contested AND NOT accepted").join(loaded, GRAIN_NO).where("since < seq").select("seq", F.lit("grain_exists")),
        met.select("seq", F.lit("grain_exists")),
    ]
    reasons = found[0]
    for more in found[1:]:
        reasons = reasons.unionAll(more)
    return reasons.distinct().join(result.files.select("seq", "source_file"), "seq").select("source_file", "reason")
