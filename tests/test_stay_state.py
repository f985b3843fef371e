"""State kept per stay: late, repeated and corrected events, stops and restarts, exact medians, SQL questions."""

from __future__ import annotations

import datetime as dt
import statistics

import pandas as pd
import pytest
from pyspark.sql import functions as F

from acuity.functions import presets as P
from acuity.operators import features as FE
from acuity.plans import cohort, questions, streams
from acuity.plans.incremental import StayState, ValueCounts
from acuity.sources.sinks import BucketedTable
from acuity.sources.tables import SCHEMAS, read_tables
from acuity.streaming import pipelines as SP

T0 = dt.datetime(2024, 1, 1)


# All rows of this module are made up for the tests.
def _rows(spark, table, rows):
    """Rows of a source table from dicts; columns not given are NULL, or neutral where NULL is not allowed."""
    neutral = {"string": "", "int": 0, "bigint": 0, "timestamp": T0}
    fields = SCHEMAS[table].fields
    data = [tuple(r.get(f.name, None if f.nullable else neutral[f.dataType.simpleString()]) for f in fields)
            for r in rows]
    return spark.createDataFrame(data, SCHEMAS[table])


def _events(spark):
    """Two deliveries per table: repeated readings, a late one, and a result that a correction moves to another stay."""
    def reading(i, stay, rate, day=0):
        return {"vitalperiodicid": i, P.KEY: stay, "heartrate": rate, "recorded_at": T0 + dt.timedelta(days=day)}

    def lab(i, stay, value, day):
        return {"labid": i, P.KEY: stay, "labname": "WBC x 1000", "labresult": value,
                "recorded_at": T0 + dt.timedelta(days=day)}

    name = P.LAB_PIVOT[0][0]
    labs = [[lab(1, 1, 9.0, 0), lab(2, 1, 5.0, 3)], [lab(1, 2, 7.0, 1), lab(2, 1, 50.0, 2), lab(1, 2, 7.0, 1)]]
    return {
        "vitalperiodic": [_rows(spark, "vitalperiodic", r) for r in (
            [reading(1, 1, 80.0), reading(2, 1, 95.0, 2), reading(1, 1, 80.0)],
            [reading(2, 1, 95.0, 2), reading(3, 2, 70.0), reading(4, 99, 60.0)])],
        "lab": [_rows(spark, "lab", [r | {"labname": name} for r in part]) for part in labs],
        "medication": [_rows(spark, "medication", r) for r in (
            [{"medicationid": 1, P.KEY: 1, "drugname": "Dopamine 400 mg"}],
            [{"medicationid": 1, P.KEY: 1, "drugname": "Dopamine 400 mg"}, {"medicationid": 2, P.KEY: 2}])],
    }


def _static(spark):
    return {"patient": _rows(spark, "patient", [{P.KEY: i, "age": "70", "gender": "Male"} for i in (1, 2, 3)]),
            "apachepatientresult": _rows(spark, "apachepatientresult", [
                {"apachepatientresultsid": 1, P.KEY: 1, "apachescore": 50}])}


def _plain(df):
    return sorted(map(tuple, df.collect()), key=repr)


@pytest.mark.parametrize("newest_first", [False, True])
def test_state_equals_batch_whatever_the_order(spark, scratch, newest_first):
    events, state = _events(spark), StayState(spark, f"{scratch}/state", buckets=4)
    for number in ((1, 0) if newest_first else (0, 1)):
        for name, parts in events.items():
            batch = f"{name}-{number}"
            for _ in range(2):      # a run that stopped before finishing a batch repeats it
                state.absorb(batch, {name: parts[number]})
            state.finish(batch)
    state.absorb("static", _static(spark))
    whole = {name: parts[0].unionByName(parts[1]) for name, parts in events.items()} | _static(spark)
    want = FE.assemble_raw(whole)
    assert _plain(state.raw(_static(spark)["patient"].select(P.KEY)).select(*want.columns)) == _plain(want)


def test_a_batch_of_labs_is_read_once(spark, scratch):
    labs, read = _events(spark)["lab"][1], spark.sparkContext.accumulator(0)

    def counted(batches):
        for batch in batches:
            read.add(batch.num_rows)
            yield batch

    state = StayState(spark, f"{scratch}/state", buckets=4)
    changed = state.absorb("labs", {"lab": labs.mapInArrow(counted, labs.schema)})
    assert _plain(changed) == [(1,), (2,)] and read.value == 3


def test_risk_stream_equals_batch_after_restart(spark, small, scratch):
    tables = read_tables(spark, small)
    names = ("vitalperiodic", "lab", "medication")
    static = {name: tables[name] for name in ("patient", "apachepatientresult")}
    for name in names:
        tables[name].where(F.col(P.KEY) % 2 == 0).coalesce(1).write.parquet(f"{scratch}/{name}/part0")

    def risks():
        def score(raw):     # stands for a model: any function of the feature rows
            total = sum(F.coalesce(F.col(c).cast("double"), F.lit(0.0)) for c in (*P.VITAL_COLUMNS, *P.LAB_COLUMNS,
                                                                                   *P.DRUG_COLUMNS))
            none = F.lit(None).cast("double")
            return raw.select(P.KEY, F.lit("sum").alias("model"), F.round(total, 6).alias("probability"),
                              none.alias("risk_percent"), F.lit("").alias("tier"), none.alias("low_percent"),
                              none.alias("high_percent"))

        sources = {n: SP.table_stream(spark, "", n, files_per_trigger=1, path=f"{scratch}/{n}/*") for n in names}
        found = streams.run_stay_risk(StayState(spark, f"{scratch}/state", buckets=4), static, sources, score,
                                      BucketedTable(spark, f"{scratch}/risks", P.KEY, 4))
        return _plain(found), _plain(score(FE.assemble_raw(tables)).select(*found.columns))

    first, whole = risks()
    assert len(first) == len(whole) and first != whole
    for name in names:          # the rest arrives later, together with rows that came before
        tables[name].coalesce(1).write.parquet(f"{scratch}/{name}/part1")
    second, whole = risks()
    assert second == whole
    assert risks()[0] == whole


def test_value_counts_give_exact_medians_after_changes(spark, scratch):
    counts = ValueCounts(spark, f"{scratch}/counts", ("a", "b", "never"), ("g",))
    rows = [(0.1, -3.0, "x"), (0.1001, 7.0, "y"), (5.0, None, "y"), (1e12, -3.5, None), (0.1, 2.0, "x")]

    def frame(some):
        return spark.createDataFrame(some, "a double, b double, g string").withColumn("never", F.lit(None).cast("double"))

    def check(some):
        found = counts.medians()
        for i, c in enumerate("ab"):
            assert found[c] == statistics.median(r[i] for r in some if r[i] is not None)
        assert found["never"] is None

    counts.change(frame([]), frame(rows), 0)
    check(rows)
    assert counts.mode("g") == "x"
    new = [(0.3, 8.0, "y")]
    for _ in range(2):          # recorded once
        counts.change(frame(rows[:1]), frame(new), 1)
    check(rows[1:] + new)
    assert counts.mode("g") == "y"


def test_drug_outcomes_take_search_texts_as_data(spark, small):
    patient, orders = (t.toPandas() for t in read_tables(spark, small, ("patient", "medication")).values())
    texts = (*questions.SEARCH_TEXTS, "%", "DOPA", "")
    got = {r["search_text"]: tuple(r)[1:] for r in questions.sql_drug_outcomes(spark, small, texts).collect()}
    assert set(got) == set(texts)
    for text in texts:
        hit = orders[[isinstance(n, str) and text.lower() in n.lower() for n in orders["drugname"]]]
        first = hit.groupby(P.KEY)["drugorderoffset"].min()
        stays = patient[patient[P.KEY].isin(first.index)]
        median = first[stays[P.KEY]].median()
        assert got[text] == (len(stays), int((stays["hospitaldischargestatus"] == "Expired").sum()),
                             None if pd.isna(median) else median)
    other = questions.ask(spark, small, "SELECT count(*) AS n FROM patient WHERE gender <=> :g", {"g": "' OR 1=1 --"})
    assert other.first()["n"] == 0


def test_hospital_deaths_add_up(spark, small):
    rows = cohort.hospital_benchmark(spark, small).toPandas()
    risks = cohort.recalibrated_risk(spark, small).toPandas().merge(
        read_tables(spark, small, ("patient",))["patient"].toPandas(), on=P.KEY)
    for (model, hospital), part in risks.groupby(["model", "hospitalid"]):
        row = rows[(rows.model == model) & (rows.hospitalid == hospital)].iloc[0]
        p, deaths = part.calibrated_probability, (part.hospitaldischargestatus == "Expired").sum()
        assert (row.n, row.observed) == (len(part), deaths) and row.expected == pytest.approx(p.sum(), abs=1e-9)
        if p.sum() > 1e-9:
            assert row.ratio == pytest.approx(deaths / p.sum())
    for _, part in rows.groupby("model"):
        assert part.expected.sum() == pytest.approx(part.observed.sum())
