"""Clean flow table: numeric natives, finite rows, exact dedupe, target and class.

The dedupe is one hash aggregate over the 39 measurements plus the raw label texts;
copies of a hot record combine map-side before the shuffle, so a record repeated a
million times costs one row of shuffle per map task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flowrank.functions.expr import clean_class, coerce_float, hash_order, hash_unit, is_finite, label_flag
from flowrank.operators.rankhist import smallest_hashes
from flowrank.session import work_dir
from flowrank.sources.tables import IDENTITY_COLUMNS, MODEL_FEATURES, NATIVE_COLUMNS

# Columns the fail-closed input contract requires: target, class and seven measurements.
REQUIRED_COLUMNS = ["Label", "Attack", "L4_DST_PORT", "PROTOCOL", "IN_BYTES", "IN_PKTS",
                    "OUT_BYTES", "OUT_PKTS", "FLOW_DURATION_MILLISECONDS"]
REQUIRED_MEASUREMENTS = REQUIRED_COLUMNS[2:]
NUMERIC_TYPES = ("tinyint", "smallint", "int", "bigint", "float", "double")


def finite_natives(raw: DataFrame, natives=NATIVE_COLUMNS, also: tuple[str, ...] = ()) -> DataFrame:
    """Natives as DOUBLE, and the columns ``also``; rows with a null, NaN or infinite native removed."""
    cols = [F.col(c).cast("double").alias(c) for c in natives]
    df = raw.select("flow_id", *cols, "Label", "Attack", *also)
    cond = None
    for c in natives:
        ok = is_finite(c)
        cond = ok if cond is None else (cond & ok)
    return df.filter(cond)


def clean_flows(raw: DataFrame, natives=NATIVE_COLUMNS, largest: tuple[str, ...] = ()) -> DataFrame:
    """The clean flow table: one row per distinct (natives, Label, Attack).

    Keeps the smallest flow_id of each group; adds y_is_attack (Label read as a nonzero
    number) and attack_class (U+FFFD → '-', trimmed, case kept). Of the columns ``largest``, each
    group keeps its largest value.
    """
    fin = finite_natives(raw, natives, largest)
    grouped = fin.groupBy(*natives, "Label", "Attack").agg(
        F.min("flow_id").alias("flow_id"), *[F.max(c).alias(c) for c in largest])
    return grouped.select(
        "flow_id", *natives,
        label_flag("Label").alias("y_is_attack"),
        clean_class("Attack").alias("attack_class"), *largest)


def dedupe_stats(raw: DataFrame, natives=NATIVE_COLUMNS) -> DataFrame:
    """Input rows, rows dropped as non-finite, rows before/after the exact dedupe."""
    fin = finite_natives(raw, natives)
    groups = (fin.groupBy(*natives, "Label", "Attack").agg(F.count(F.lit(1)).alias("_c"))
              .agg(F.count(F.lit(1)).alias("rows"), F.sum("_c").alias("rows_before_dedupe")))
    total = raw.agg(F.count(F.lit(1)).alias("input_rows"))
    g = groups.collect()[0]
    t = total.collect()[0]["input_rows"]
    before = g["rows_before_dedupe"] or 0
    rows = g["rows"] or 0
    return raw.sparkSession.createDataFrame(
        [(t, t - before, before, rows, before - rows)],
        "input_rows bigint, nonfinite_rows_dropped bigint, rows_before_dedupe bigint, rows bigint, "
        "duplicate_rows_removed bigint")


def dataset_manifest(clean: DataFrame, n_features: int = len(NATIVE_COLUMNS)) -> DataFrame:
    """One row: rows, feature count, attack rate (%), rows per class, class count."""
    per_class = clean.groupBy(F.coalesce("attack_class", F.lit("null")).alias("attack_class")).agg(
        F.count(F.lit(1)).alias("n"), F.sum(F.col("y_is_attack").cast("long")).alias("pos"))
    return per_class.agg(
        F.sum("n").alias("n_rows"),
        F.lit(n_features).cast("int").alias("n_features"),
        (F.lit(100.0) * F.sum("pos") / F.sum("n")).alias("attack_rate_pct"),
        F.map_from_entries(F.collect_list(F.struct("attack_class", "n")))
        .alias("class_counts"),
        F.count(F.lit(1)).cast("int").alias("n_classes"))


def class_counts(clean: DataFrame) -> DataFrame:
    """Flows per attack class (benign excluded, case-insensitive), largest first."""
    attacks = clean.filter(~F.coalesce(F.upper("attack_class") == "BENIGN", F.lit(False)))
    return (attacks.groupBy("attack_class").agg(F.count(F.lit(1)).alias("n"))
            .orderBy(F.col("n").desc(), F.col("attack_class").asc_nulls_first()))


def class_balance(clean: DataFrame) -> DataFrame:
    """Rows and traffic share (%) per (class, target)."""
    per = clean.groupBy("attack_class", "y_is_attack").agg(F.count(F.lit(1)).alias("rows"))
    total = clean.count()
    return (per.withColumn("share_pct", F.lit(100.0) * F.col("rows") / F.lit(float(max(total, 1))))
            .orderBy(F.col("rows").desc(), F.col("attack_class").asc_nulls_first()))


def top_port_attack_rate(clean: DataFrame, k: int = 15) -> DataFrame:
    """Attack rate on the k most frequent destination ports (ties by port)."""
    per = clean.groupBy("L4_DST_PORT").agg(
        F.count(F.lit(1)).alias("n"), F.avg(F.col("y_is_attack").cast("double")).alias("attack_rate"))
    return per.orderBy(F.col("n").desc(), F.col("L4_DST_PORT").asc()).limit(int(k))


def class_signature(clean: DataFrame, features=MODEL_FEATURES, clip: float = 3.0) -> DataFrame:
    """Per class and feature: (class mean − overall mean) / (sample std + 1e-9), clipped."""
    overall = clean.agg(*[F.avg(F.col(f)).alias(f"m_{i}") for i, f in enumerate(features)],
                        *[F.stddev_samp(F.col(f)).alias(f"s_{i}") for i, f in enumerate(features)]).collect()[0]
    per = clean.groupBy("attack_class").agg(
        F.count(F.lit(1)).alias("n"), *[F.avg(F.col(f)).alias(f"c_{i}") for i, f in enumerate(features)])
    structs = []
    for i, f in enumerate(features):
        m = overall[f"m_{i}"]
        s = overall[f"s_{i}"]
        z = (F.col(f"c_{i}") - F.lit(m)) / F.lit((s if s is not None and s == s else 0.0) + 1e-9)
        structs.append(F.struct(F.lit(f).alias("feature"),
                                F.least(F.greatest(z, F.lit(-clip)), F.lit(clip)).alias("z")))
    return (per.select("attack_class", "n", F.inline(F.array(*structs)))
            .select("attack_class", "feature", "n", "z"))


def example_per_class(clean: DataFrame, classes: list[str] | None = None,
                      features=MODEL_FEATURES) -> DataFrame:
    """The smallest-flow_id row of each listed class, with the model features."""
    df = clean.filter(F.col("attack_class").isNotNull())
    if classes is not None:
        df = df.filter(F.col("attack_class").isin(list(classes)))
    best = df.groupBy("attack_class").agg(
        F.min_by(F.struct("flow_id", *features), F.col("flow_id")).alias("_r"))
    return best.select("attack_class", *[F.col(f"_r.{c}").alias(c) for c in ["flow_id", *features]])


def first_rows(clean: DataFrame, n: int = 2000) -> DataFrame:
    """The n smallest flow_ids (a bounded top-k), ordered by flow_id."""
    return clean.orderBy("flow_id").limit(int(n))


def coerce_features(flows: DataFrame, features=MODEL_FEATURES) -> DataFrame:
    """Model-ready FLOAT features: null/NaN → 0, clipped to ±3e38."""
    return flows.select("flow_id", *[coerce_float(f).alias(f) for f in features])


def bernoulli_subsample(raw: DataFrame, fraction: float = 0.27, seed: int = 42) -> DataFrame:
    """Keep each flow with probability ``fraction`` as a fixed function of (seed, flow_id)."""
    keep = raw.filter(hash_unit(seed, "flow_id") < F.lit(float(fraction)))
    return keep.drop(*[c for c in IDENTITY_COLUMNS if c in raw.columns])


def fixed_size_sample(clean: DataFrame, n: int = 1_500_000, seed: int = 42) -> DataFrame:
    """Exactly min(n, rows) flows: the n smallest seeded hashes of flow_id."""
    total = clean.count()
    if total <= n:
        return clean
    keyed = clean.withColumn("_h", hash_order(seed, "flow_id"))
    return keyed.filter(smallest_hashes(keyed, None, "_h", "flow_id", {None: int(n)})).drop("_h")


def stratified_split(clean: DataFrame, test_fraction_tenths: int = 3, seed: int = 42) -> DataFrame:
    """Seeded train/test split with ceil(0.3·n) test rows, per class floor or ceil.

    Within each class rows are ordered by a seeded hash of flow_id; the first t_c rows of
    class c go to test.  The t_c are floor(0.3·n_c) plus one for the classes with the
    largest remainders until the total is ceil(0.3·n) (integer arithmetic, no float
    rounding).  Each cut is an exact order statistic per class.
    """
    # Cleaning is dear, so what the cut needs of its result is written once.
    path = work_dir(clean.sparkSession, "split-order")
    clean.select("flow_id", "y_is_attack").write.parquet(path)
    return with_split(clean.sparkSession.read.parquet(path), test_fraction_tenths, seed)


def with_split(stored: DataFrame, test_fraction_tenths: int = 3, seed: int = 42) -> DataFrame:
    """Stored clean flows with their part of :func:`stratified_split` in ``split``; no row moves."""
    keyed = stored.withColumn("_h", hash_order(seed, "flow_id"))
    counts = {r["y_is_attack"]: r["n"] for r in
              keyed.groupBy("y_is_attack").agg(F.count(F.lit(1)).alias("n")).collect()}
    n = sum(counts.values())
    k = test_fraction_tenths
    want_total = (k * n + 9) // 10
    take = {c: (k * nc) // 10 for c, nc in counts.items()}
    short = want_total - sum(take.values())
    by_rem = sorted(counts, key=lambda c: (-((k * counts[c]) % 10), str(c)))
    for c in by_rem[:short]:
        take[c] += 1
    test = smallest_hashes(keyed, "y_is_attack", "_h", "flow_id", take)
    return keyed.withColumn("split", F.when(test, "test").otherwise("train")).drop("_h")


def class_weight(split: DataFrame) -> DataFrame:
    """Attack-row weight: training negatives per positive (at least one positive)."""
    tr = split.filter(F.col("split") == "train")
    return tr.agg(F.count_if(F.col("y_is_attack") == 1).alias("positives"),
                  F.count_if(F.col("y_is_attack") == 0).alias("negatives")).select(
        "positives", "negatives",
        (F.col("negatives") / F.greatest(F.col("positives"), F.lit(1))).cast("double").alias("scale_pos_weight"))


def required_columns_check(df: DataFrame, required=REQUIRED_COLUMNS,
                           measurements=REQUIRED_MEASUREMENTS, fail: bool = True) -> DataFrame:
    """Presence, type, null count and verdict per required column; raises when any fails.

    Null counts for all present columns come from one aggregate pass.
    """
    types = dict(df.dtypes)
    present = [c for c in required if c in types]
    nulls = df.agg(*[F.count_if(F.col(c).isNull()).alias(c) for c in present]).collect()[0] if present else {}
    rows = []
    for c in required:
        if c in types:
            ok = (types[c] in NUMERIC_TYPES) if c in measurements else True
            rows.append((c, True, types[c], int(nulls[c]), ok))
        else:
            rows.append((c, False, None, None, False))
    out = df.sparkSession.createDataFrame(
        rows, "column_name string, present boolean, data_type string, null_count bigint, ok boolean")
    bad = [r[0] for r in rows if not r[4]]
    if bad and fail:
        raise ValueError(f"input contract failed; missing or unusable columns: {', '.join(bad)}")
    return out
