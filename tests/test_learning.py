"""Check model accuracy on holdout data, recomputed from the raw tables, and guard against data leakage."""

from collections import Counter
from datetime import date, datetime, timedelta
from itertools import product
from statistics import mean, median

import numpy as np
import pytest
from pyspark.sql.functions import col, lit

from contactloom.learning import (
    escalation,
    forecast,
    handle_time,
    market,
    queries,
    typification,
)
from contactloom.learning.models import StoredModel
from contactloom.learning.queries import FORECAST_START, TRAINING_CUTOFF
from contactloom.operators.bots import START_TIME_COLUMN
from contactloom.sources.tables import Sources
from tests.support import (
    assert_same_rows,
    connect_duckdb,
    make_dataframe,
    records,
    source_rows,
    values,
)

LATER = datetime(2025, 10, 1)
LEGS_SQL = """(SELECT DISTINCT *, talk_time_second + ifnull(held_time_second, 0) AS handle
           FROM segments WHERE handle IS NOT NULL)"""


def fetch_rows(data_dir: str, sql: str) -> list[tuple]:
    return connect_duckdb(data_dir).sql(sql).fetchall()


def test_topic_model_beats_majority_class_baseline(spark, small_dir, store):
    result = typification.train_topic_model(
        Sources(spark, small_dir)["claims"], TRAINING_CUTOFF, store
    )
    predictions = {
        (ticket, subject): rest for ticket, subject, *rest in values(result.predictions)
    }
    rows = fetch_rows(
        small_dir,
        f"""SELECT ticket_id, subject_desc, claim_ai_typification,
                   min(created_dt) OVER (PARTITION BY ticket_id) >= '{TRAINING_CUTOFF}'
            FROM claims WHERE ticket_id IS NOT NULL AND created_dt IS NOT NULL""",
    )
    assert predictions.keys() == {
        (ticket, subject) for ticket, subject, _, is_new in rows if is_new
    }

    [(majority_label, _)] = Counter(
        topic for _, _, topic, is_new in rows if topic and not is_new
    ).most_common(1)
    holdout = [
        (topic, *predictions[ticket, subject])
        for ticket, subject, topic, is_new in rows
        if topic and is_new
    ]
    accuracy = mean(topic == predicted for topic, predicted, _ in holdout)
    assert accuracy - mean(topic == majority_label for topic, _, _ in holdout) >= 0.4
    assert mean(confidence for _, _, confidence in holdout) == pytest.approx(
        accuracy, abs=0.1
    )
    assert result.quality["accuracy"] == pytest.approx(accuracy)

    subject_df = make_dataframe(spark, [("mi maleta no llegó",)], "subject_desc string")
    model = StoredModel(store, typification.MODEL).load_weights()
    assert values(typification.predict_topics(model, subject_df), "predicted") == [
        "Equipaje"
    ]


@pytest.mark.parametrize("old_label", [None, "A"])
def test_topic_model_trains_only_on_tickets_before_cutoff(spark, make_dir, old_label):
    new_ticket = {"ticket_id": "new", "created_dt": LATER, "claim_ai_typification": "B"}
    data_dir = make_dir(
        claims=[
            {"claim_ai_typification": old_label},
            new_ticket,
            new_ticket,
            new_ticket | {"subject_desc": None},
        ]
    )
    predictions = values(
        queries.learn_ticket_typification(spark, data_dir), "predicted", "confidence"
    )
    assert predictions == [(old_label, old_label and 1.0)] * 2


def test_topic_model_supports_high_cardinality_labels(spark, make_dir):
    # Each synthetic subject is a single word that is also its topic label.
    topics = ["".join(letters) for letters in product("abcdefghij", repeat=3)][:600]
    train_tickets = [
        {"ticket_id": topic, "subject_desc": topic, "claim_ai_typification": topic}
        for topic in topics
    ]
    test_tickets = [
        {"ticket_id": f"new {topic}", "subject_desc": topic, "created_dt": LATER}
        for topic in topics
    ]
    predictions = queries.learn_ticket_typification(
        spark, make_dir(claims=train_tickets + test_tickets)
    )
    assert values(predictions, "subject_desc", "predicted") == list(zip(topics, topics))


def test_market_model_meets_accuracy_threshold(spark, small_dir, store):
    predictions = records(queries.learn_missing_market(spark, small_dir, store=store))
    expected = fetch_rows(
        small_dir,
        f"""SELECT conversation_id, min(CASE WHEN market_code = 'BR' THEN 'BR' WHEN market_code <> '' THEN 'SSC' END)
            FROM segments LEFT JOIN bot_sessions USING (conversation_id) WHERE conversation_id IS NOT NULL
            GROUP BY 1 HAVING min(conversation_date) >= '{TRAINING_CUTOFF}' ORDER BY 1""",
    )
    assert (
        sorted((row["conversation_id"], row["known_market"]) for row in predictions)
        == expected
    )
    accuracy = mean(
        row["predicted_market"] == row["known_market"]
        for row in predictions
        if row["known_market"]
    )
    assert accuracy >= 0.85
    assert dict(values(StoredModel(store, market.MODEL_NAME).quality.read()))[
        "accuracy"
    ] == pytest.approx(accuracy)


def test_escalation_model_meets_auc_threshold_and_is_calibrated(
    spark, small_dir, store
):
    result = escalation.train_escalation_model(
        Sources(spark, small_dir)["bot_sessions"], TRAINING_CUTOFF, store
    )
    predictions = values(result.predictions, "is_has_queue", "escalation_probability")
    sessions = fetch_rows(
        small_dir,
        f"SELECT DISTINCT * FROM bot_sessions WHERE {START_TIME_COLUMN} >= '{TRAINING_CUTOFF}'",
    )
    assert len(predictions) == len(sessions)
    negatives, positives = (
        np.array([p for flag, p in predictions if flag == label]) for label in (0, 1)
    )
    auc = np.mean(np.sign(positives[:, None] - negatives) + 1) / 2
    assert auc >= 0.68 and result.quality["area_under_roc"] == pytest.approx(
        auc, abs=0.005
    )
    assert np.mean([*negatives, *positives]) == pytest.approx(
        len(positives) / (len(negatives) + len(positives)), abs=0.05
    )


def test_handle_time_model_beats_median_baseline(spark, small_dir, store):
    result = handle_time.train_handle_time_model(
        Sources(spark, small_dir)["segments"], TRAINING_CUTOFF, store
    )
    predictions = values(result.predictions)
    columns = f"(queue_name, factory_name, message_type), handle, conversation_date >= '{TRAINING_CUTOFF}'"
    legs = fetch_rows(small_dir, f"SELECT {columns} FROM {LEGS_SQL}")
    holdout = [
        (features, seconds) for features, seconds, is_holdout in legs if is_holdout
    ]
    assert {row[:3]: row[3] for row in predictions} == Counter(
        features for features, _ in holdout
    )

    predicted_seconds = {row[:3]: row[4] for row in predictions}
    baseline = median(seconds for _, seconds, is_holdout in legs if is_holdout is False)
    mae = mean(
        abs(seconds - predicted_seconds[features]) for features, seconds in holdout
    )
    assert mae <= 0.95 * mean(abs(seconds - baseline) for _, seconds in holdout)
    assert result.quality["mean_absolute_error"] == pytest.approx(mae)


def test_handle_time_model_predicts_zero_for_queue_with_nonpositive_durations(
    spark, make_dir
):
    times = [("INSTANT", 0), ("INSTANT", -5), ("SLOW", 600)]
    train_legs = [
        {"conversation_id": str(n), "queue_name": q, "talk_time_second": t}
        for n in range(25)
        for q, t in times
    ]
    test_legs = [
        {"queue_name": queue, "conversation_date": LATER.date()}
        for queue in ("INSTANT", "SLOW")
    ]
    predictions = queries.learn_handle_time(
        spark, make_dir(segments=train_legs + test_legs)
    )
    actual = values(predictions, "queue_name", "expected_seconds")
    assert actual == [
        ("INSTANT", pytest.approx(0, abs=1)),
        ("SLOW", pytest.approx(600, rel=0.05)),
    ]


def test_holdout_labels_do_not_leak_and_null_features_are_scored(spark, make_dir):
    leg = {
        "conversation_date": LATER.date(),
        "queue_name": None,
        "factory_name": None,
        "talk_time_second": 900,
    }
    session = {
        START_TIME_COLUMN: LATER,
        "is_has_queue": 1,
        "market_code": "BR",
        "intent_type": None,
        "channel_type": None,
    }
    data_dir = make_dir(segments=[leg], bot_sessions=[session])
    assert values(queries.learn_missing_market(spark, data_dir), "br_probability") == [
        0.5
    ]
    assert values(
        queries.learn_bot_escalation(spark, data_dir), "escalation_probability"
    ) == [0.5]
    assert values(queries.learn_handle_time(spark, data_dir), "expected_seconds") == [
        0.0
    ]


def test_forecast_captures_weekly_seasonality(spark, make_dir):
    rng = np.random.default_rng(0)
    days = [FORECAST_START + timedelta(offset) for offset in range(-500, 28)]
    facts = [
        {
            "canal": channel,
            "call_date": day,
            "factor": float(rng.poisson(level * (0.4 if day.weekday() > 4 else 1))),
        }
        for channel, level in {"Voz": 200, "Chat": 40}.items()
        for day in days
    ]
    recent = [
        fact for fact in facts if 0 < (FORECAST_START - fact["call_date"]).days <= 28
    ]
    rows = records(queries.forecast_channel_volume(spark, make_dir(volume_facts=facts)))
    baseline = {
        row["canal"]: mean(f["factor"] for f in recent if f["canal"] == row["canal"])
        for row in rows
    }
    error = sum(abs(row["forecast_volume"] - row["actual_volume"]) for row in rows)
    assert len(rows) == 2 * 28
    assert error <= 0.5 * sum(
        abs(baseline[row["canal"]] - row["actual_volume"]) for row in rows
    )


def test_forecast_beats_trailing_mean_baseline_on_large_dataset(spark, large_dir):
    date_filter = (
        f"call_date >= DATE '{FORECAST_START}' - 28 AND call_date < '{FORECAST_START}'"
    )
    baseline_sql = f"SELECT canal, sum(ifnull(factor, 1)) / 28 FROM volume_facts WHERE {date_filter} GROUP BY 1"
    baseline = dict(fetch_rows(large_dir, baseline_sql))
    rows = records(queries.forecast_channel_volume(spark, large_dir))
    error = sum(abs(row["forecast_volume"] - row["actual_volume"]) for row in rows)
    assert error <= 0.9 * sum(
        abs(baseline.get(row["canal"], 0) - row["actual_volume"]) for row in rows
    )


def test_forecast_does_not_leak_future_data(spark, messy_dir):
    facts = Sources(spark, messy_dir)["volume_facts"]
    all_data_df = forecast.forecast_volume(facts, FORECAST_START)
    history_only_df = forecast.forecast_volume(
        facts.filter(col("call_date") < lit(FORECAST_START)), FORECAST_START
    )
    assert_same_rows(
        all_data_df.drop("actual_volume"), history_only_df.drop("actual_volume")
    )
    assert min(values(all_data_df, "forecast_volume")) >= 0

    february_rows = [
        row
        for row in source_rows(messy_dir, "volume_facts")
        if row["call_date"] and row["canal"]
    ]
    february_rows = [
        row
        for row in february_rows
        if FORECAST_START <= row["call_date"] < date(2026, 3, 1)
    ]
    weights = [1 if row["factor"] is None else row["factor"] for row in february_rows]
    assert sum(values(all_data_df, "actual_volume")) == pytest.approx(sum(weights))


def test_agent_clusters_have_low_within_cluster_variance(spark, small_dir):
    agents = values(queries.cluster_agents(spark, small_dir))
    expected = fetch_rows(
        small_dir,
        f"""SELECT agent_bp_number, count(*), median(handle), avg(if(held_time_second > 0, 1, 0)) FROM {LEGS_SQL}
            WHERE agent_bp_number IS NOT NULL GROUP BY 1 HAVING count(*) >= 20 ORDER BY 1""",
    )
    metrics = np.array(agents)[:, :4]
    clusters = np.array(agents)[:, 4]
    assert metrics == pytest.approx(np.array(expected))
    z_scores = (metrics[:, 2:] - metrics[:, 2:].mean(axis=0)) / metrics[:, 2:].std(
        axis=0
    )
    inertia = sum(
        z_scores[clusters == label].var(axis=0).sum() * (clusters == label).sum()
        for label in range(4)
    )
    assert inertia <= 0.4 * (z_scores**2).sum()


def test_agents_with_identical_features_share_a_cluster(spark, make_dir):
    agents = [1] * 20 + [2] * 20 + [3] * 19
    legs = [
        {"agent_bp_number": agent, "conversation_id": f"c{n}"}
        for n, agent in enumerate(agents)
    ]
    clusters = queries.cluster_agents(spark, make_dir(segments=legs))
    assert values(clusters, "agent_bp_number", "cluster_no") == [(1, 0), (2, 0)]


def test_unsupervised_themes_align_with_known_labels(spark, small_dir):
    themes = records(queries.discover_ticket_topics(spark, small_dir))
    assert sorted(theme["theme_no"] for theme in themes) == list(
        range(1, len(themes) + 1)
    )
    assert sum(theme["share"] for theme in themes) == pytest.approx(1)
    assert (
        sum(
            theme["share"] * (theme["main_typification_share"] or 0) for theme in themes
        )
        >= 0.6
    )
    distinct_rows = fetch_rows(
        small_dir,
        "SELECT DISTINCT ticket_id, subject_desc, claim_ai_typification FROM claims",
    )
    assert sum(theme["records"] for theme in themes) == len(distinct_rows)


def test_theme_without_dominant_label_is_flagged_as_candidate(spark, make_dir):
    # The subjects are synthetic test data.
    known = [("Hola, mi maleta no llegó", "Equipaje")] * 5
    novel = [
        ("WIFI lento a bordo, por favor", label)
        for label in ("Equipaje", "Pagos", "Cuenta", None)
    ]
    claims = [
        {
            "ticket_id": f"t{index}",
            "subject_desc": subject,
            "claim_ai_typification": label,
        }
        for index, (subject, label) in enumerate(known + novel)
    ]
    themes = queries.discover_ticket_topics(
        spark, make_dir(claims=claims + [{"subject_desc": None}])
    )
    assert values(themes, "theme_no", "words", "candidate") == [
        (1, ["llego", "maleta"], False),
        (2, ["bordo", "lento", "wifi"], True),
        (3, [], False),
    ]
