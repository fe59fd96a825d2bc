"""The user-facing explanation API.

>>> model = explain(frames, outcome="target", features=FEATURES)
>>> model.patterns.show(); model.trace.show()
>>> scored = model.transform(new_frames)      # q and matched pattern ids
>>> model.save(out_dir, "target")              # Parquet and one CSV file
"""

from __future__ import annotations

import hashlib
from collections.abc import Sequence
from dataclasses import asdict, dataclass, field

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from lattix.operators.model import MATCHED, Q, RUN, S, estimate_by_run, qcol
from lattix.plans.train import Prepared, RunState, Settings, patterns_frame, prepare, prepare_cumulative, trace_frame, train
from lattix.sources.sinks import write_patterns_csv, write_patterns_parquet
from lattix.schema import RESERVED

#: Columns of an explanation table beside its features.
TABLE_MEASURES = ("id", "support", "observation", "multiplier", "gain", "kl")


@dataclass
class Explanation:
    """Fitted explanation tables (one per run) with their divergence trace."""

    prep: Prepared
    states: dict[int, RunState]
    run_name: str | None = None
    #: The features' own names; the tables are built under neutral ones, so any name will do.
    names: dict[str, str] = field(default_factory=dict)

    @property
    def patterns(self) -> DataFrame:
        return patterns_frame(self.prep, self.states, self.run_name).withColumnsRenamed(self.names)

    @property
    def trace(self) -> DataFrame:
        return trace_frame(self.prep, self.states, self.run_name)

    def model(self) -> dict[int, list[dict]]:
        return {r: st.patterns for r, st in self.states.items()}

    def transform(self, df: DataFrame) -> DataFrame:
        """Add ``matched`` (ids of matching patterns), ``s`` and ``q`` to every row.

        With one table per value of a run column, each row is scored by the
        table of its own value (rows whose value has no table get no
        estimate); the tables travel as one literal map, so this is a
        projection plus a broadcast join with the small value-to-table map.
        """
        fields = self.prep.feature_fields
        model = self.model()
        df = df.withColumns({alias: qcol(name) for alias, name in self.names.items()})
        if self.run_name is None:
            scored = estimate_by_run(df.withColumn(RUN, F.lit(0)), model, fields)
        else:
            spark = df.sparkSession
            mapping = spark.createDataFrame(
                [(i, v) for i, v in enumerate(self.prep.runs)],
                T.StructType([T.StructField(RUN, T.IntegerType()),
                              T.StructField("_value", self.prep.run_field.dataType)]),
            )
            keyed = df.join(F.broadcast(mapping), qcol(self.run_name).eqNullSafe(F.col("_value")), "left")
            scored = estimate_by_run(keyed.drop("_value"), model, fields)
        return (
            scored.withColumnRenamed(MATCHED, "matched")
            .withColumnRenamed(S, "s")
            .withColumnRenamed(Q, "q")
            .drop(RUN, *self.names)
        )

    def save(self, out_dir: str, name: str) -> None:
        """Write ``patterns_<name>`` as Parquet and as one header CSV ordered by id."""
        table = self.patterns
        write_patterns_parquet(table, out_dir, name)
        write_patterns_csv(table, out_dir, name)


def _aliases(df: DataFrame, features: Sequence[str], run_col: str | None, outputs: Sequence[str]) -> dict[str, str]:
    """A neutral name for each feature, none of which is a column of ``df``."""
    missing = [f for f in features if f not in df.columns]
    if missing:
        raise ValueError(f"unknown feature columns: {missing}")
    if len(set(features)) != len(features):
        raise ValueError("a feature is listed twice")
    clash = sorted(set(features) & {*outputs, *([run_col] if run_col else [])})
    if clash:
        raise ValueError(f"feature names clash with output columns: {clash}")
    stem = "feature"
    while any(c.startswith(stem) for c in df.columns):
        stem += "x"
    return {f"{stem}{i}": f for i, f in enumerate(features)}


def explain(
    df: DataFrame,
    outcome: str = "target",
    features: Sequence[str] | None = None,
    id_col: str = "id",
    run_col: str | None = None,
    settings: Settings | None = None,
    state_dir: str | None = None,
    stop_after_round: int | None = None,
    drop_invalid: bool = True,
    seed_by_run: bool = False,
) -> Explanation:
    """Mine, fit and return explanation tables of ``outcome`` over ``features``.

    Rows whose outcome is not 0 or 1 are set aside (or rejected when
    ``drop_invalid`` is False).  Saved state below ``state_dir`` is taken up
    only by a run of the same input, outcome, features and settings.  With ``run_col`` one table is built per
    value of that column (of each element, if it holds arrays), all in the same Spark jobs; with ``seed_by_run`` the
    n-th value's samples are drawn with seed n (from 0).
    """
    settings = settings or Settings()
    if features is None:
        skip = set(RESERVED) | {outcome, id_col} | ({run_col} if run_col else set())
        features = [c for c in df.columns if c not in skip]
    feats = list(features)
    if not drop_invalid:
        bad = df.where(~qcol(outcome).isin(0, 1) | qcol(outcome).isNull()).limit(1).count()
        if bad:
            raise ValueError(f"outcome {outcome!r} holds values other than 0 and 1")
    names = _aliases(df, feats, run_col, TABLE_MEASURES)
    bound = df.where(qcol(outcome).isin(0, 1)).select(
        qcol(id_col).alias("id"),
        *[qcol(f).alias(alias) for alias, f in names.items()],
        qcol(outcome).cast("double").alias("p"),
        *([qcol(run_col)] if run_col else []),
    )
    seed = F.col(RUN) if seed_by_run else settings.seed
    prep = prepare(bound, list(names), run_col, settings.sample_size, seed)
    if state_dir is not None:
        state_dir = f"{state_dir.rstrip('/')}/{fingerprint(prep, names, outcome, settings)}"
    states = train(prep, settings, state_dir, stop_after_round)
    return Explanation(prep, states, run_col, names)


def fingerprint(prep: Prepared, names: dict[str, str], outcome: str, settings: Settings) -> str:
    """Names what a run's saved state was made from: input, outcome, features and settings.

    How many rounds are asked for is left out, so a finished run can go on.
    """
    asked = {k: v for k, v in asdict(settings).items() if k != "rounds"}
    parts = [sorted(names.items()), outcome, asked, [str(r) for r in prep.runs]]
    for table in filter(None, (prep.cells, prep.reservoir)):
        rows = F.xxhash64(*[qcol(c) for c in table.columns], *[qcol(c).isNull() for c in table.columns])
        parts.append(str(table.agg(F.count(F.lit(1)), F.sum(rows.cast("decimal(38,0)"))).collect()[0]))
    return hashlib.sha256(repr(parts).encode()).hexdigest()[:16]


def explain_cumulative(
    df: DataFrame,
    day_col: str,
    outcome: str = "target",
    features: Sequence[str] | None = None,
    id_col: str = "id",
    settings: Settings | None = None,
    last_day=None,
) -> Explanation:
    """One explanation per day D over the rows whose ``day_col`` is on or before D."""
    settings = settings or Settings()
    feats = list(features) if features is not None else None
    if feats is None:
        raise ValueError("features must be given for a cumulative explanation")
    names = _aliases(df, feats, day_col, TABLE_MEASURES)
    bound = df.where(qcol(outcome).isin(0, 1)).select(
        qcol(id_col).alias("id"), *[qcol(f).alias(alias) for alias, f in names.items()],
        qcol(outcome).cast("double").alias("p"), qcol(day_col),
    )
    prep = prepare_cumulative(bound, list(names), day_col, settings.sample_size, settings.seed, last_day)
    states = train(prep, settings)
    return Explanation(prep, states, day_col, names)
