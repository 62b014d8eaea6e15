"""A full set of input tables in which nearly every row is an edge case.

All data is synthetic, including the malformed JSON and CSV.
"""

import json
import math
import random
from datetime import date, datetime, timedelta, timezone

import pyarrow.parquet as pq

from demandflow import schemas
from demandflow.queries.chain import EXPERIMENT, HISTORY_END, MODEL_NAME
from tests.support import INF, NAN, arrow_table

LARGE_ITEM_ID = 2_000_000_000_001


def days_ago(days):
    return HISTORY_END - timedelta(days=days)


def timestamp_at_hour(hour):
    return datetime(2018, 1, 2, tzinfo=timezone.utc) + timedelta(hours=hour)


def model_json(**overrides):
    model = {
        "mode": "additive",
        "level": 20,
        "slope": 0.01,
        "changepoints": [{"day": 100, "delta": -0.004}],
        "weekly": [3, -2, -1.5, -1, 0, 0.5, 1e0],
        "yearly": [{"sin": 2.0, "cos": -1}, {"sin": 0.25, "cos": 0.5}],
        "sigma": 2.5,
    }
    return json.dumps(
        {name: v for name, v in {**model, **overrides}.items() if v is not ...}
    )


def _history():
    rng = random.Random(7)

    def simulate_sales(lag, level):
        weekly_factor = 1.3 if days_ago(lag).weekday() >= 5 else 0.9
        yearly_factor = 1 + 0.3 * math.sin(2 * math.pi * lag / 365.25)
        return round(
            level
            * (1 - lag / 4000)
            * weekly_factor
            * yearly_factor
            * rng.uniform(0.9, 1.1),
            2,
        )

    def make_series(store, item, lags, sales_fn):
        return [(days_ago(lag), store, item, sales_fn(lag)) for lag in lags]

    return [
        *make_series(1, 1, range(900), lambda lag: simulate_sales(lag, 50)),
        *make_series(1, 1, range(0, 800, 9), lambda lag: simulate_sales(lag, 60)),
        *make_series(
            1,
            2,
            [n for n in range(400) if not 100 < n < 170],
            lambda lag: simulate_sales(lag, 9),
        ),
        *make_series(1, 10, range(-20, 260), lambda lag: simulate_sales(lag, 20)),
        *make_series(
            1, LARGE_ITEM_ID, range(500, 760), lambda lag: simulate_sales(lag, 300)
        ),
        *make_series(-2, -3, range(250), lambda lag: simulate_sales(lag, 30) - lag / 5),
        *make_series(2, 1, range(0, 700, 7), lambda lag: simulate_sales(lag, 15)),
        *make_series(2, 2, range(220), lambda lag: 0.0),
        *make_series(2, 3, range(220), lambda lag: 4.0),
        *make_series(2, 4, range(220), lambda lag: 500.0 - 2 * lag),
        *make_series(2, 5, range(40), lambda lag: None),
        *make_series(2, 6, range(300), lambda lag: float(lag % 11 == 0)),
        *make_series(3, 1, [5], lambda lag: 8.0),
        *make_series(3, 2, [900, 901], lambda lag: 6000.0 * (lag - 900)),
        *make_series(3, 3, [0, 95, 96], lambda lag: 3.0 + lag),
        *make_series(3, 4, range(120), lambda lag: simulate_sales(lag, 12)),
        *make_series(3, 5, range(20), lambda lag: simulate_sales(lag, 12)),
        *make_series(4, 1, [1, 2, 3], {1: 5.0, 2: NAN, 3: 7.0}.get),
        *make_series(4, 2, [200, 201, 202], {200: INF, 201: 1.0, 202: 2.0}.get),
        (days_ago(1000), 1, 1, None),
        (days_ago(30), 1, 2, NAN),
        (days_ago(31), 1, 2, 4000.0),
        (days_ago(32), 1, 2, -0.0),
        (days_ago(600), 4, 3, INF),
        (days_ago(600), 4, 3, -INF),
        (date(2012, 2, 29), 4, 4, 1.0),
        (date(1969, 12, 28), 4, 4, 2.0),
        (date(2011, 5, 5), 4, 5, None),
        *[(days_ago(3), 1, 10, 21.0), (None, 1, 1, 3.0), (days_ago(4), None, 1, 5.0)]
        * 2,
        *[(days_ago(4), 1, None, NAN), (None, None, None, None), (None, 9, 9, -1.0)]
        * 2,
    ]


def _updates():
    rng = random.Random(8)
    new_readings = [
        (days_ago(-days_ahead), store, item, round(rng.uniform(10, 40), 1))
        for days_ahead in range(1, 11)
        for store, item in [(1, 1), (1, 2), (1, 10), (2, 1), (7, 7)]
    ]
    edge_cases = [
        (days_ago(-1), 2, 2, 0.0),
        (days_ago(-1), 2, 3, 4.0),
        (days_ago(-1), 3, 1, 6.0),
        (days_ago(-2), 1, 1, None),
        (days_ago(-3), 1, 1, NAN),
        (days_ago(-4), 1, 1, 90.0),
        (days_ago(-5), 1, 2, INF),
        (days_ago(0), 1, 1, None),
        (days_ago(700), 1, 1, -3.0),
        (days_ago(1), 2, 5, 2.0),
        (days_ago(900), 3, 2, NAN),
        (date(2010, 1, 5), 1, 1, NAN),
        (None, 1, 1, 5.0),
        (days_ago(-1), None, 1, 5.0),
        (days_ago(-1), 1, None, 5.0),
    ]
    readings = [
        *edge_cases[:3],
        *new_readings,
        *edge_cases[3:],
        (days_ago(-1), 3, 1, NAN),
    ]
    rows = [
        (update_id, timestamp_at_hour(update_id // 4), *reading)
        for update_id, reading in enumerate(readings)
    ]
    return rows + rows[::5]


def _export_lines():
    lines = [
        "2018-01-29,1,1,5",
        "2018-01-29,1,1,5",
        '"2018-01-29","1","2","7.25"\r',
        " 2018-01-30 , 007 , 2 , -3 \r",
        "2018-01-31,1,1,",
        '2018-01-31,1,2,""',
        '2018-01-31," 1",2,3',
        '2018-01-31,""1"",2,3',
        "\t2018-01-31,1,2,3",
        "2018-01-31,1,2,3\n",
        "﻿date,store,item,sales",
        "2018-02-30,1,1,5",
        "2016-02-29,1,1,5",
        "2018-2-3,1,1,5",
        "0000-01-01,1,1,5",
        "2018-02-01,-1,1,5",
        "2018-02-01,1,１２,5",
        f"2018-02-01,1,{'9' * 18},5",
        f"2018-02-01,1,{'1' * 19},5",
        *(
            f"2018-02-01,1,1,{sales}"
            for sales in ("NaN", "1e3", "5.", ".5", "+5", "-", '"')
        ),
        '2018-02-01,1,1,"1,5"',
        "2018-02-01;1;1;5",
        ",,,",
        " \r ",
        "",
        None,
    ]
    rows = [
        ("a.csv", line_number, line) for line_number, line in enumerate(lines, start=1)
    ]
    return [*rows, *rows[:6], ("A.csv", 2, lines[0])]


def _messages():
    def make_payload(
        day='"2018-02-10"', store="1", item="1", extra_fields=',"sales":5'
    ):
        return f'{{"date":{day},"store":{store},"item":{item}{extra_fields}}}'

    payloads = [
        make_payload(),
        f" \n{make_payload(extra_fields='')}\n",
        *(
            make_payload(extra_fields=f',"sales":{v}')
            for v in ("null", "-2.5", "1e2", '"5"', "true", "[5]")
        ),
        make_payload(extra_fields=',"till":{"store":"x","sales":"y"},"Sales":"z"'),
        *(
            make_payload(store=v)
            for v in ("-4", "1.0", "1e0", '"1"', "null", 2**63 - 1, 2**63)
        ),
        *(
            make_payload(day=v)
            for v in ('"2018-02-30"', '"2018-2-1"', '"2018-02-10 "', "20180210")
        ),
        make_payload().replace("date", "Date"),
        *(
            make_payload() + suffix
            for suffix in ("x", "]", make_payload(), f",{make_payload()}")
        ),
        make_payload()[:-1],
        make_payload().replace('"', "'"),
        f"[{make_payload()}]",
        *("{}", "null", "7", '"text"', "", " ", None),
    ]
    rows = [
        (index, timestamp_at_hour(index), payload)
        for index, payload in enumerate(payloads)
    ]
    return rows + rows[::3]


def _runs():
    def make_run(run_id, experiment_id, hour, val_mape, **overrides):
        return {
            "run_id": run_id,
            "experiment_id": experiment_id,
            "status": "FINISHED",
            "lifecycle_stage": "active",
            "start_time": timestamp_at_hour(hour),
            "artifact_uri": f"lake/{run_id}",
            "val_mape": val_mape,
            **overrides,
        }

    return [
        make_run("old", 1, 0, 0.3, params={"max_eval": "2", "partial_model": "True"}),
        make_run(
            "served",
            1,
            1,
            0.2,
            tags={"estimator_name": "x"},
            params={"partial_model": "true"},
        ),
        make_run("staged", 1, 2, 0.2, params={}, tags={"estimator_name": None}),
        make_run("tie-early", 1, 3, 0.1),
        make_run("tie-b", 1, 4, 0.1),
        make_run("tie-a", 1, 4, 0.1, status="FAILED", lifecycle_stage="deleted"),
        *(make_run(f"out-{v}", 1, 5, v) for v in (0.01, 0.0, -1.0, NAN, None)),
        make_run("endless", 1, 6, INF),
        make_run("other", 2, 0, 0.02),
        make_run("only-nan", 3, 0, NAN),
        make_run("orphan", 99, 0, 0.5),
    ]


def _versions():
    rows = [
        (MODEL_NAME, "2", "Archived", "old"),
        (MODEL_NAME, "3", "None", "staged"),
        (MODEL_NAME, "8", "Archived", None),
        (MODEL_NAME, "9", "Production", "old"),
        (MODEL_NAME, "10", "Production", "served"),
        (MODEL_NAME, "11", "Staging", "staged"),
        (MODEL_NAME, "12", "Archived", "staged"),
        *(
            (MODEL_NAME, v, "Production", "staged")
            for v in ("099", "v20", "30\n", "1234567890")
        ),
        ("Store-Demand", "50", "Production", "served"),
        ("wordy", "latest", "Production", "old"),
        ("wordy", "0", "Staging", "old"),
        ("runless", "1", "Production", None),
        ("purged", "1", "Production", "gone"),
        ("unbelievable", "1", "Production", "out-0.0"),
        ("unbeaten", "1", "Production", "tie-early"),
        ("hopeless", "1", "Production", "only-nan"),
        ("orphaned", "1", "production", "orphan"),
        ("orphaned", "2", "None", "orphan"),
    ]
    sources = {"old": "lake/old/model", "served": "moved/served/model"}
    return [(*row, sources.get(row[3]), timestamp_at_hour(0)) for row in rows]


def _models():
    start = datetime(2016, 1, 1, 23, 30, tzinfo=timezone.utc)
    changepoints = [(300, 0.002), (40, 0), (-5, 1), (300, -0.002), (20, -1), (760, 0.5)]
    multiplicative_fields = {
        "mode": "multiplicative",
        "weekly": [0.2, -0.1, 0, 0, 0, 0, 0.1],
        "yearly": [],
    }
    long_array_fields = {
        "changepoints": [{"day": 25 * k, "delta": (-1) ** k / 500} for k in range(31)],
        "yearly": [{"sin": 1 / k, "cos": -0.5 / k} for k in range(1, 14)],
    }
    invalid_payloads = [
        None,
        "",
        "[]",
        model_json()[:50],
        model_json() + "}",
        *(model_json(mode=mode) for mode in ("Additive", None, 1)),
        *(model_json(sigma=sigma) for sigma in (-0.1, "2", None, True, ...)),
        *(
            model_json(weekly=w)
            for w in ([0] * 6, [0] * 8, [0] * 6 + [None], [0] * 6 + ["1"], 7)
        ),
        *(
            model_json(changepoints=c)
            for c in (None, {}, [None], [3], {"day": 1, "delta": 1})
        ),
        *(model_json(changepoints=[{"day": d, "delta": 1}]) for d in (1.5, "1", 2**63)),
        *(model_json(level=level) for level in ("NaN", "", [20], {"level": 20})),
        *(
            model_json(yearly=y)
            for y in (..., [{"sin": 1}], [{"Sin": 1, "cos": 1}], [[1, 2]])
        ),
    ]
    payloads = {
        ("served", 1, 1): model_json(note={"mode": "x"}, holidays="none"),
        ("served", 1, 2): model_json(**multiplicative_fields),
        ("served", 1, 10): model_json(
            changepoints=[{"day": d, "delta": v} for d, v in changepoints]
        ),
        ("served", 2, 2): model_json(
            **multiplicative_fields, level=0, slope=0, changepoints=[], sigma=0
        ),
        ("served", 2, 4): model_json(
            **long_array_fields, holidays=[1, {"name": []}], _seal="mine"
        ),
        ("served", 8, 8): model_json(level=-50),
        ("served", 2, 1): model_json(level="20"),
        ("staged", 1, 1): model_json(level=22),
        ("staged", 1, 2): model_json(**multiplicative_fields),
        ("staged", 2, 1): model_json(),
        ("staged", 2, 2): model_json(),
        ("old", 1, 1): model_json(level=1),
        ("old", 2, 1): model_json(level=2),
        ("old", 3, 3): model_json(level=3),
        ("gone", 1, 1): model_json(),
        **{
            ("served", 5, item): payload
            for item, payload in enumerate(invalid_payloads)
        },
    }
    params = [
        '{"changepoint_prior_scale":0.1,"holidays_prior_scale":2,"seasonality_mode":"additive"}',
        '{"changepoint_prior_scale":4e-1,"seasonality_prior_scale":0,'
        '"seasonality_mode":"additive"}',
        '{"seasonality_prior_scale":"3","holidays_prior_scale":-1,"seasonality_mode":"Additive"}',
        '{"seasonality_prior_scale":3,"seasonality_mode":7}',
        '{"seasonality_prior_scale":9,"seasonality_mode":"addi',
        None,
    ]
    errors = [1.5, NAN, 30.0, None, INF]
    return [
        (*key, payload, params[index % 6], start, *[errors[index % 5]] * 7)
        for index, (key, payload) in enumerate(payloads.items())
    ]


def _issued_forecasts():
    rng = random.Random(9)
    series = [(1, 1), (1, 2), (1, 10), (2, 1), (2, 3), (2, 4), (2, 6), (3, 1), (8, 8)]
    rows = []
    for origin in (days_ago(92), days_ago(60), days_ago(31)):
        for store, item in series:
            for lead in range(1, 91):
                yhat = rng.uniform(5, 50)
                values = [yhat, yhat - 9, yhat + 9]
                if rng.random() < 0.1:
                    values[rng.randrange(3)] = rng.choice([None, NAN, INF, 0.0])
                rows.append(
                    (origin, origin + timedelta(days=lead), store, item, *values)
                )
        rows += [
            (origin, origin + timedelta(days=n), 2, 2, 0.0, 0.0, 0.0)
            for n in range(1, 40)
        ]
    return rows + rows[::7]


def _holidays():
    rows = [
        ("XA", date(year, 12, 19), "Frost Eve") for year in (2015, 2016, 2017, 2018)
    ]
    return [
        *rows,
        *rows,
        ("XA", days_ago(12), "Fair"),
        ("xa", days_ago(20), "Not"),
        ("XB", days_ago(21), "Nor"),
    ]


def write_edge_case_tables(output_dir):
    experiments = [
        (1, EXPERIMENT, "active", None),
        (2, EXPERIMENT + " ", "deleted", timestamp_at_hour(0)),
        (3, "nothing valid", "active", timestamp_at_hour(0)),
        (4, "no runs", "active", timestamp_at_hour(0)),
    ]
    tables = {
        "demand_history": (schemas.READINGS, _history()),
        "demand_updates": (schemas.UPDATES, _updates()),
        "export_lines": (schemas.EXPORT_LINES, _export_lines()),
        "demand_messages": (schemas.MESSAGES, _messages()),
        "holiday_calendar": (schemas.HOLIDAY_CALENDAR, _holidays()),
        "experiments": (schemas.EXPERIMENTS, experiments),
        "training_runs": (schemas.RUNS, _runs()),
        "model_versions": (schemas.MODEL_VERSIONS, _versions()),
        "series_models": (schemas.SERIES_MODELS, _models()),
        "issued_forecasts": (schemas.ISSUED_FORECASTS, _issued_forecasts()),
    }
    for name, (schema, rows) in tables.items():
        pq.write_table(arrow_table(schema, rows), output_dir / f"{name}.parquet")
