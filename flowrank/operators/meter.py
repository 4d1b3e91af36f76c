"""Raw flow-meter captures: raw table build, column profile and decisions, flattening.

The profile drives the flattening: a first job profiles every raw column in one
distributed pass (unpivot + two aggregates), the small per-column result (one row per
column) is read on the driver, and the flattening projection is planned from it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flowrank.functions.expr import attack_flag_from_class, normalise_label, strip_ws
from flowrank.sources.tables import meter_measurement_columns

INF = float("inf")


def day_of(source_file) -> F.Column:
    """Capture day: the file name up to, not including, the first '.pcap'."""
    return F.substring_index(F.col(source_file) if isinstance(source_file, str) else source_file, ".pcap", 1)


def raw_build(captures: DataFrame) -> DataFrame:
    """Raw table: record_id, _day, every measurement as DOUBLE (text parsed), raw label.

    Numeric text keeps its value; 'Infinity', '-Infinity' and 'NaN' become ±inf and NaN;
    empty or unparseable text becomes null.  Column names are trimmed, order kept.
    """
    df = captures.toDF(*[c.strip() for c in captures.columns])
    measures = meter_measurement_columns(df)
    types = dict(df.dtypes)
    cols = []
    for c in measures:
        if types[c] == "string":
            cols.append(F.expr(f"try_cast(`{c}` as double)").alias(c))
        else:
            cols.append(F.col(c).cast("double").alias(c))
    return df.select("record_id", day_of("source_file").alias("_day"), *cols, "label")


def raw_columns(raw: DataFrame) -> list[str]:
    return [c for c in raw.columns if c not in ("record_id", "_day", "label")]


def _finite(v: F.Column) -> F.Column:
    return v.isNotNull() & ~F.isnan(v) & (F.abs(v) != F.lit(INF))


def raw_column_profile(raw: DataFrame) -> DataFrame:
    """Per raw column: NaN/null, ±inf counts, distinct finite values, zero share, range, mean."""
    cols = raw_columns(raw)
    hist = (raw.select(*cols).unpivot([], cols, "raw_column", "value")
            .groupBy("raw_column", "value").agg(F.count(F.lit(1)).alias("c")))
    v = F.col("value")
    fin = _finite(v)
    prof = hist.groupBy("raw_column").agg(
        F.coalesce(F.sum(F.when(v.isNull() | F.isnan(v), F.col("c"))), F.lit(0)).alias("null_count"),
        F.coalesce(F.sum(F.when(v == F.lit(INF), F.col("c"))), F.lit(0)).alias("pos_inf_count"),
        F.coalesce(F.sum(F.when(v == F.lit(-INF), F.col("c"))), F.lit(0)).alias("neg_inf_count"),
        F.count_if(fin).alias("unique_finite"),
        F.sum(F.when(fin, F.col("c"))).alias("_finite_n"),
        F.sum(F.when(fin & (v == 0), F.col("c"))).alias("_zeros"),
        F.min(F.when(fin, v)).alias("min"),
        F.max(F.when(fin, v)).alias("max"),
        (F.sum(F.when(fin, v * F.col("c"))) / F.sum(F.when(fin, F.col("c")))).alias("mean"))
    position = F.create_map(*[x for i, c in enumerate(cols) for x in (F.lit(c), F.lit(i))])
    return prof.select(
        "raw_column", position[F.col("raw_column")].cast("int").alias("position"),
        F.col("null_count").cast("long").alias("null_count"),
        F.col("pos_inf_count").cast("long").alias("pos_inf_count"),
        F.col("neg_inf_count").cast("long").alias("neg_inf_count"),
        F.col("unique_finite").cast("long").alias("unique_finite"),
        F.when(F.coalesce(F.col("_finite_n"), F.lit(0)) == 0, F.lit(1.0))
        .otherwise(F.coalesce(F.col("_zeros"), F.lit(0)) / F.col("_finite_n")).alias("zero_frac"),
        "min", "max", "mean").orderBy("position")


def duplicate_columns(raw: DataFrame) -> DataFrame:
    """Columns equal to an earlier column in every row (NaN = NaN, null = null, 0.0 = -0.0).

    Phase 1 fingerprints every column in one order-free pass (XOR of a 64-bit hash of
    (record_id, value)); phase 2 verifies only columns with equal fingerprints, row by
    row, in one more pass.  Neither phase shuffles rows.
    """
    cols = raw_columns(raw)
    spark = raw.sparkSession

    def norm(c):
        v = F.col(c)
        return F.when(v == 0, F.lit(0.0)).otherwise(v)

    fp = raw.agg(*[F.bit_xor(F.xxhash64(F.col("record_id"), norm(c))).alias(f"f{i}")
                   for i, c in enumerate(cols)],
                 *[F.count_if(F.col(c).isNull()).alias(f"n{i}") for i, c in enumerate(cols)]).collect()[0]
    groups: dict = {}
    for i, c in enumerate(cols):
        groups.setdefault((fp[f"f{i}"], fp[f"n{i}"]), []).append(c)
    pairs = [(a, b) for g in groups.values() if len(g) > 1 for i, a in enumerate(g) for b in g[i + 1:]]
    result = []
    if pairs:
        chk = raw.agg(*[F.count_if(~F.col(a).eqNullSafe(F.col(b))).alias(f"d{i}")
                        for i, (a, b) in enumerate(pairs)]).collect()[0]
        twins = [(a, b) for i, (a, b) in enumerate(pairs) if chk[f"d{i}"] == 0]
        pos = {c: i for i, c in enumerate(cols)}
        first: dict = {}
        for a, b in twins:
            lo, hi = (a, b) if pos[a] < pos[b] else (b, a)
            if hi not in first or pos[lo] < pos[first[hi]]:
                first[hi] = lo
        result = sorted(first.items(), key=lambda t: pos[t[0]])
    return spark.createDataFrame(result, "raw_column string, duplicate_of string")


def column_decisions(profile: DataFrame, duplicates: DataFrame) -> DataFrame:
    """Keep, repair or drop each raw column; the first rule that holds wins."""
    p = profile.join(duplicates, on="raw_column", how="left")
    infs = F.col("pos_inf_count") + F.col("neg_inf_count")
    dup = F.col("duplicate_of").isNotNull()
    few = F.col("unique_finite") <= 1
    decision = (F.when(dup, "DROP duplicate column")
                .when(few & (F.col("zero_frac") == 1.0), "DROP all-zero")
                .when(few, "DROP constant")
                .when(infs > 0, "KEEP (repair inf)")
                .otherwise("KEEP"))
    reason = (F.when(dup, F.concat(F.lit("byte-identical to `"), F.col("duplicate_of"), F.lit("`")))
              .when(few & (F.col("zero_frac") == 1.0), "every value is 0")
              .when(few, "one distinct finite value")
              .when(infs > 0, F.concat(F.format_number(infs, 0), F.lit(" inf values to repair")))
              .otherwise(""))
    return p.select("raw_column", "position", decision.alias("decision"), reason.alias("reason"),
                    F.coalesce(F.col("duplicate_of"), F.lit("")).alias("duplicate_of")).orderBy("position")


def decision_summary(decisions: DataFrame) -> DataFrame:
    kept = F.col("decision").startswith("KEEP")
    per = decisions.groupBy("decision").agg(F.count(F.lit(1)).cast("int").alias("n"))
    dmap = per.agg(F.map_from_entries(F.collect_list(F.struct("decision", "n"))).alias("decisions"))
    rest = decisions.agg(
        F.count(F.lit(1)).cast("int").alias("n_raw_columns"),
        F.count_if(kept).cast("int").alias("n_kept"),
        F.map_from_entries(F.collect_list(F.when(~kept, F.struct("raw_column", "reason")))).alias("dropped"),
        F.transform(F.array_sort(F.collect_list(F.when(F.col("decision") == "KEEP (repair inf)",
                                                       F.struct("position", "raw_column")))),
                    lambda x: x["raw_column"]).alias("inf_repaired"))
    d = dmap.collect()[0]["decisions"]
    return rest.select("n_raw_columns", "n_kept",
                       F.create_map(*[x for k, v in sorted((d or {}).items())
                                      for x in (F.lit(k), F.lit(v))]).cast("map<string,int>").alias("decisions"),
                       "dropped", "inf_repaired")


def flatten_provenance(profile: DataFrame, decisions: DataFrame) -> DataFrame:
    kept = F.col("decision").startswith("KEEP")
    j = profile.join(decisions.drop("position"), on="raw_column", how="inner")
    return j.select(
        "raw_column", F.col("position").alias("raw_position"),
        F.when(kept, "YES").otherwise("").alias("in_flattened"), "decision",
        F.when(kept & (F.col("reason") == ""), F.lit("carried through unchanged")).otherwise(F.col("reason"))
        .alias("reason"),
        "duplicate_of", "null_count", (F.col("pos_inf_count") + F.col("neg_inf_count")).alias("inf_count"),
        "unique_finite", "zero_frac", "min", "max", "mean").orderBy("raw_position")


def label_normalise(captures: DataFrame) -> DataFrame:
    per = captures.groupBy(F.col("label").alias("raw_label")).agg(F.count(F.lit(1)).alias("n"))
    cls = normalise_label("raw_label")
    return per.select("raw_label", cls.alias("attack_class"),
                      attack_flag_from_class(cls).alias("y_is_attack"), "n").orderBy(F.col("n").desc())


def rows_per_day(captures: DataFrame) -> DataFrame:
    """Rows per (day, trimmed label) plus per-label totals with a null day."""
    df = captures.select(day_of("source_file").alias("_day"), strip_ws("label").alias("label"))
    per_day = df.groupBy("_day", "label").agg(F.count(F.lit(1)).alias("n"))
    totals = per_day.groupBy("label").agg(F.sum("n").alias("n")).select(
        F.lit(None).cast("string").alias("_day"), "label", "n")
    return per_day.unionByName(totals).orderBy(F.col("_day").asc_nulls_last(), F.col("label"))


def attack_rate_by_day(captures: DataFrame) -> DataFrame:
    y = attack_flag_from_class(normalise_label("label"))
    return (captures.select(day_of("source_file").alias("_day"), y.alias("y"))
            .groupBy("_day").agg(F.count(F.lit(1)).alias("rows"), F.sum("y").cast("long").alias("attacks"))
            .withColumn("attack_rate", F.col("attacks") / F.col("rows")).orderBy("_day"))


def flatten(raw: DataFrame, decisions_rows: list) -> tuple[DataFrame, DataFrame]:
    """Model-ready table from the raw table and the collected decisions.

    Returns (flattened rows, cells-filled one-row frame).  Kept columns in raw order;
    infinities in repair columns become null; every null or NaN becomes 0; FLOAT; class
    normalised, binary target; exact duplicates removed (the day is not part of it).
    """
    ordered = sorted(decisions_rows, key=lambda r: r["position"])
    kept = [r["raw_column"] for r in ordered if r["decision"].startswith("KEEP")]
    repair = {r["raw_column"] for r in ordered if r["decision"] == "KEEP (repair inf)"}

    def repaired(c):
        v = F.col(c)
        return F.when(F.abs(v) == F.lit(INF), F.lit(None).cast("double")).otherwise(v) if c in repair else v

    staged = raw.select(*[repaired(c).alias(c) for c in kept], "label")
    filled = staged.agg(*[F.count_if(F.col(c).isNull() | F.isnan(F.col(c))).alias(c) for c in kept]) \
        if kept else staged.agg(F.lit(0).alias("_none"))
    cells = filled.select((sum((F.col(c) for c in kept), F.lit(0)) if kept else F.lit(0)).cast("long")
                          .alias("cells_filled"))
    cls = normalise_label("label")
    flat = staged.select(
        *[F.when(F.col(c).isNull() | F.isnan(F.col(c)), F.lit(0.0)).otherwise(F.col(c)).cast("float").alias(c)
          for c in kept],
        cls.alias("attack_class"), attack_flag_from_class(cls).alias("y_is_attack"))
    return flat.dropDuplicates(kept + ["attack_class", "y_is_attack"]), cells

