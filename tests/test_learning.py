"""Test the ML jobs for holdout accuracy, data leakage and handling of edge-case input."""

import math
import random
import re
from collections import Counter, defaultdict
from datetime import datetime
from itertools import product

import numpy as np
import pytest
from pyspark.sql import functions as F

from emberline import catalog
from emberline.plans.facts import distinct_notes
from emberline.plans.learning.failure_labels import (
    failure_label_review,
    failure_type_classifier,
)
from emberline.plans.learning.forecast import (
    building_deficiency_forecast,
    building_deficiency_outlook,
)
from emberline.plans.learning.manufacturers import manufacturer_imputation
from emberline.plans.learning.peer_groups import building_segments
from emberline.plans.learning.tagger import (
    lexicon_suggestions,
    noun_phrases_trained,
    tag_in_context,
)
from emberline.plans.learning.topics import note_topics
from emberline.plans.notes.key_phrases import noun_phrases
from emberline.plans.sql import RAISED_CTE, INSPECTED_DEVICES_CTE
from emberline.sources.tables import Tables, folder_source
from tests.comparison import assert_same_rows, query, collect_rows, get_reference_sql
from tests.fleets import write_tables
from tests.marked_notes import ANNOTATED_NOTES

APPROXIMATE_JOBS = [
    pytest.param(job, id=name)
    for name, job in catalog.jobs().items()
    if not get_reference_sql(job)
]


@pytest.fixture(scope="module")
def one_of_each(tmp_path_factory):
    timestamp = datetime(2020, 1, 1)
    return write_tables(
        tmp_path_factory.mktemp("one_of_each"),
        lexicon=[("low", "J")],
        buildings=[(1, "HQ")],
        inspections=[(1, 1, 1, timestamp)],
        devices=[
            (device_id, 1, "horns", "Acme", f"H{device_id}") for device_id in range(10)
        ],
        deficiencies=[(1, 1, 1, "Horn", "lobby", "open", timestamp)],
        deficiency_stages=[(1, "Low Power", "low voltage")],
    )


@pytest.mark.parametrize("job", APPROXIMATE_JOBS)
def test_job_handles_empty_and_minimal_input(spark, empty, one_of_each, job):
    empty_df = job(spark, empty)
    minimal_df = job(spark, one_of_each)
    assert collect_rows(empty_df) == []
    assert len(collect_rows(minimal_df)) <= 10
    assert empty_df.dtypes == minimal_df.dtypes


def test_classifier_beats_majority_baseline_on_holdout(spark, sample_data):
    input_dir = sample_data / "sf0.01"
    predictions = {
        row[:2]: row[3]
        for row in collect_rows(failure_type_classifier(spark, input_dir))
    }
    examples = query(
        input_dir,
        "SELECT DISTINCT * FROM deficiency_stages WHERE CAST(COLUMNS(*) AS VARCHAR) <> ''",
    )
    ((majority_label, _),) = Counter(
        label for key, label, _ in examples if key % 5
    ).most_common(1)
    gains = [
        (predictions[key, note] == label) - (majority_label == label)
        for key, label, note in examples
        if key % 5 == 0
    ]
    assert len(gains) >= 500
    assert np.mean(gains) >= 0.2


def test_classifier_scores_every_note_and_ignores_holdout_labels(spark, awkward):
    rows = collect_rows(failure_type_classifier(spark, awkward))
    notes_sql = "SELECT DISTINCT deficiency_id, note, deficiency_id % 5 = 0 FROM deficiency_stages"
    assert_same_rows(
        [row[:3] for row in rows],
        query(awkward, f"{notes_sql} WHERE deficiency_id IS NOT NULL AND note <> ''"),
    )
    assert len({(row[1], *row[3:]) for row in rows}) == len({row[1] for row in rows})
    assert all(row[3] and 0 <= row[4] <= 1 for row in rows)

    altered_label = F.expr("if(deficiency_id % 5 = 0, 'Planted', failure_types)")
    altered_source = {
        "deficiency_stages": Tables(spark, awkward).deficiency_stages.withColumn(
            "failure_types", altered_label
        )
    }
    assert sorted(
        collect_rows(failure_type_classifier(spark, altered_source))
    ) == sorted(rows)


def test_classifier_predicts_null_without_training_labels(spark, tmp_path):
    input_dir = write_tables(
        tmp_path, deficiency_stages=[(5, "Damaged", "bent"), (6, "", "bent")]
    )
    assert [
        row.predicted_type
        for row in failure_type_classifier(spark, input_dir).collect()
    ] == [None, None]


def test_label_review_flags_missing_and_contradicted_labels(spark, tmp_path):
    note_by_label = {
        "Leaking": "steady drip from gasket",
        "Low Power": "weak swollen battery cell",
    }
    stages = [
        (key, label, note)
        for key in range(100)
        for label, note in note_by_label.items()
    ]
    stages += [
        (key, label, "replaced") for key in range(100) for label in note_by_label
    ]
    stages += [
        (201, "Leaking", note_by_label["Low Power"]),
        (202, None, "steady drip"),
        (203, "", "replaced"),
    ]
    stages += [(204, None, "zzyzx"), (None, None, "steady drip"), (206, None, None)]
    review_df = failure_label_review(
        spark, write_tables(tmp_path, deficiency_stages=stages)
    )
    rows = collect_rows(review_df.select("deficiency_id", "predicted_type", "finding"))
    findings = {key: finding for key, _, finding in rows}
    assert findings == {
        201: "doubtful",
        **dict.fromkeys([202, 203, 204, None], "missing"),
    }
    assert {(201, "Low Power"), (202, "Leaking"), (None, "Leaking")} < {
        row[:2] for row in rows
    }


def make_synthetic_word(index):
    return "w" + str(index).translate(str.maketrans("0123456789", "abcdefghij")) + "x"


def test_classifier_supports_high_cardinality_labels(spark, tmp_path):
    stages = [
        (key, f"label {key // 5}", f"the {make_synthetic_word(key // 5)} failed")
        for key in range(6000)
    ]
    input_dir = write_tables(tmp_path, deficiency_stages=stages)
    rows = failure_type_classifier(spark, input_dir).where("is_holdout").collect()
    assert len(rows) == 1200
    assert all(row.predicted_type == f"label {row.deficiency_id // 5}" for row in rows)


def test_imputation_beats_majority_baseline_on_holdout(spark, sample_data):
    labeled_rows = [
        row
        for row in manufacturer_imputation(spark, sample_data / "sf0.01").collect()
        if row.known_manufacturer
    ]
    ((majority_label, _),) = Counter(
        row.known_manufacturer for row in labeled_rows if not row.is_holdout
    ).most_common(1)
    holdout_rows = [row for row in labeled_rows if row.is_holdout]
    error_count = sum(
        row.known_manufacturer != row.predicted_manufacturer for row in holdout_rows
    )
    assert len(holdout_rows) >= 500
    assert error_count <= 0.6 * sum(
        row.known_manufacturer != majority_label for row in holdout_rows
    )


def test_imputation_covers_every_device_and_ignores_holdout_values(spark, awkward):
    rows = sorted(collect_rows(manufacturer_imputation(spark, awkward)))
    manufacturers_sql = "SELECT id, min(nullif(lower(trim(manufacturer, ' ')), '')) FROM devices GROUP BY 1 ORDER BY 1"
    assert [row[:3] for row in rows] == [
        (key, manufacturer, key % 5 == 0)
        for key, manufacturer in query(awkward, manufacturers_sql)
    ]
    assert {row[3] for row in rows} <= {row[1] for row in rows if row[1] and not row[2]}

    altered_source = folder_source(spark, awkward)
    altered_source["devices"] = altered_source["devices"].withColumn(
        "manufacturer", F.expr("if(id % 5 = 0, 'planted', manufacturer)")
    )
    assert [
        row[3]
        for row in sorted(collect_rows(manufacturer_imputation(spark, altered_source)))
    ] == [row[3] for row in rows]


def test_forecast_beats_previous_year_baseline(spark, sample_data):
    _, previous, actual, predicted = np.array(
        collect_rows(building_deficiency_forecast(spark, sample_data / "sf0.1"))
    ).T
    assert len(actual) >= 1000
    assert np.abs(predicted - actual).mean() < np.abs(previous - actual).mean()
    assert predicted.sum() == pytest.approx(actual.sum(), rel=0.25)


def test_forecast_has_exact_counts_and_no_lookahead_leakage(spark, awkward):
    rows = sorted(collect_rows(building_deficiency_forecast(spark, awkward)))
    counts_sql = f"""WITH {RAISED_CTE}
        SELECT b.id, count(*) FILTER (raised_at >= DATE '2022-06-01' AND raised_at < DATE '2023-06-01'),
               count(*) FILTER (raised_at >= DATE '2023-06-01' AND raised_at < DATE '2024-06-01')
        FROM buildings b LEFT JOIN raised ON building_id = b.id
        WHERE b.id IN (SELECT building_id FROM inspections WHERE end_date < DATE '2023-06-01') GROUP BY 1 ORDER BY 1"""
    assert [row[:3] for row in rows] == query(awkward, counts_sql)
    assert all(0 <= row[3] < math.inf for row in rows)

    pre_cutoff_source = folder_source(spark, awkward)
    pre_cutoff_source["deficiencies"] = pre_cutoff_source["deficiencies"].where(
        "last_updated_at < TIMESTAMP_NTZ '2023-06-01'"
    )
    pre_cutoff_source["inspections"] = pre_cutoff_source["inspections"].where(
        "end_date < TIMESTAMP_NTZ '2023-06-01'"
    )
    assert [
        row[3]
        for row in sorted(
            collect_rows(building_deficiency_forecast(spark, pre_cutoff_source))
        )
    ] == [row[3] for row in rows]


def test_outlook_extrapolates_constant_history(spark, tmp_path):
    inspection_dates = [datetime(year, 6, 1) for year in range(2019, 2024)]
    inspections = [
        (building, timestamp)
        for building in range(1, 21)
        for timestamp in inspection_dates
    ]
    deficiencies = [
        inspection for inspection in inspections for _ in range(inspection[0])
    ]
    input_dir = write_tables(
        tmp_path,
        buildings=[(building, None) for building in range(1, 21)],
        inspections=[(i, 1, *inspection) for i, inspection in enumerate(inspections)],
        deficiencies=[
            (i, 1, building, None, None, None, timestamp)
            for i, (building, timestamp) in enumerate(deficiencies)
        ],
    )
    expected = [
        (building, building, pytest.approx(building, abs=0.1))
        for building in range(1, 21)
    ]
    assert (
        sorted(collect_rows(building_deficiency_outlook(spark, input_dir))) == expected
    )


@pytest.mark.parametrize("scale", [None, "sf0.01"])
def test_segments_are_compact_with_exact_centroid_distances(
    spark, awkward, sample_data, scale
):
    input_dir = sample_data / scale if scale else awkward
    counts_sql = f"""WITH {INSPECTED_DEVICES_CTE} SELECT building_id, device_type, count(DISTINCT id) FROM sightings
        WHERE building_id IS NOT NULL AND device_type IS NOT NULL GROUP BY ALL"""
    device_counts = defaultdict(Counter)
    for building, device_type, count in query(input_dir, counts_sql):
        device_counts[building][device_type] = count
    rows = collect_rows(building_segments(spark, input_dir))
    assert_same_rows(
        [row[:2] for row in rows],
        [
            (key, counts.total())
            for key, counts in device_counts.items()
            if counts.total() >= 10
        ],
    )

    device_types = sorted(
        {device_type for counts in device_counts.values() for device_type in counts}
    )
    features = np.array(
        [
            [
                device_counts[building][device_type] / total
                for device_type in device_types
            ]
            for building, total, _, _ in rows
        ]
    )
    segment_ids, assignments = np.unique([row[2] for row in rows], return_inverse=True)
    centroids = np.array(
        [
            features[assignments == index].mean(axis=0)
            for index in range(len(segment_ids))
        ]
    )
    distances = np.linalg.norm(features[:, None] - centroids, axis=2)
    assigned_distances = distances[np.arange(len(rows)), assignments]
    assert [row[3] for row in rows] == pytest.approx(assigned_distances, abs=1e-7)
    assert (assigned_distances <= distances.min(axis=1) + 1e-12).mean() >= 0.95
    assert list(segment_ids) == list(range(6))
    assert (assigned_distances**2).sum() <= 0.75 * (
        (features - features.mean(axis=0)) ** 2
    ).sum()


def test_segments_separate_buildings_differing_only_in_rare_types(spark, tmp_path):
    building_type_pairs = [
        (building, f"type{type_id}")
        for building in range(1550)
        for type_id in range(128)
    ]
    building_type_pairs += [
        (building, f"rare{building // 10}") for building in range(50)
    ]
    input_dir = write_tables(
        tmp_path,
        inspections=[(building, 1, building, None) for building in range(1550)],
        devices=[
            (device_id, *pair, None, None)
            for device_id, pair in enumerate(building_type_pairs)
        ],
    )
    rows = building_segments(spark, input_dir).collect()
    assert sorted(Counter(row.segment for row in rows).values()) == [10] * 5 + [1500]
    assert max(row.distance for row in rows) < 1e-7


def test_rare_theme_is_assigned_a_topic_in_large_vocabulary(spark, tmp_path):
    # Synthetic notes in which each of the 20,000 filler words is more frequent than the rare theme's words.
    filler_texts = [
        " ".join(make_synthetic_word((5 * i + offset) % 20_000) for offset in range(20))
        for i in range(4000)
    ]
    common_notes = [
        f"{('rust salt', 'dust soot')[i % 2]} {text}"
        for i, text in enumerate(filler_texts)
    ]
    rare_notes = ["squirrel gnawed conduit", "squirrel gnawed", "gnawed conduit"]
    input_dir = write_tables(
        tmp_path,
        deficiency_stages=[(1, None, note) for note in common_notes + rare_notes],
    )
    topic_by_note = dict(
        collect_rows(note_topics(spark, input_dir, topics=3).select("note", "topic"))
    )
    assert None not in topic_by_note.values()
    assert len({topic_by_note[note] for note in rare_notes}) == 1


def test_topics_recover_synthetic_themes(spark, tmp_path):
    # Each synthetic note has three words from one theme, plus filler words shared by all themes.
    themes = [
        "rust salt corrosion pitted flaking",
        "battery voltage charger swollen cell",
        "dust grease film insect soot",
    ]
    rng, theme_by_note = random.Random(0), {}
    for i in range(300):
        sampled_words = rng.sample(themes[i % 3].split(), 3)
        theme_by_note[
            f"Found the {' and '.join(sampled_words)} in {rng.choice(['lobby', 'attic'])} {i}"
        ] = (i % 3)
    stages = [
        (1, None, note) for note in [*theme_by_note, "12", "12", "zzyzx", "found", None]
    ]

    rows = note_topics(
        spark,
        write_tables(tmp_path, deficiency_stages=stages),
        topics=3,
        words_per_topic=5,
    ).collect()
    assert {row.note: row.stage_count for row in rows if row.topic is None} == {
        "12": 2,
        "zzyzx": 1,
        "found": 1,
    }
    assigned_rows = [row for row in rows if row.topic is not None]
    assert len(assigned_rows) == 300
    assert all(
        set(row.topic_words) == set(themes[theme_by_note[row.note]].split())
        for row in assigned_rows
    )
    assert {row.topic_stage_count for row in assigned_rows} == {100}


def test_trained_phrases_match_or_beat_rule_based_baseline(spark, sample_data):
    gold_phrases = {
        re.sub(r"[][]", "", note): re.findall(r"\[(.*?)]", note.lower())
        for note in ANNOTATED_NOTES
    }
    source = folder_source(spark, sample_data / "sf0.01")
    annotated_df = spark.createDataFrame(
        [(1, None, note) for note in gold_phrases], source["deficiency_stages"].schema
    )
    source["deficiency_stages"] = source["deficiency_stages"].union(annotated_df)
    results = [
        job(spark, source).collect() for job in (noun_phrases_trained, noun_phrases)
    ]
    trained, rule_based = (
        {note: phrases or [] for note, _, phrases in rows} for rows in results
    )

    for term in ("emergency light", "date code", "exit sign"):
        notes = [
            note
            for note, phrases in rule_based.items()
            if any(term in phrase for phrase in phrases)
        ]
        assert len(notes) > 50
        assert (
            np.mean([any(term in phrase for phrase in trained[note]) for note in notes])
            >= 0.95
        ), term

    def f1_score(predicted):
        true_positives = sum(
            (Counter(predicted[note]) & Counter(phrases)).total()
            for note, phrases in gold_phrases.items()
        )
        return (
            2
            * true_positives
            / sum(
                len(predicted[note]) + len(phrases)
                for note, phrases in gold_phrases.items()
            )
        )

    assert f1_score(trained) >= f1_score(rule_based)


def test_trained_phrases_cover_every_note(spark, awkward):
    rows = collect_rows(noun_phrases_trained(spark, awkward))
    notes_sql = "SELECT note, count(*) FROM deficiency_stages WHERE note IS NOT NULL GROUP BY note"
    assert_same_rows([row[:2] for row in rows], query(awkward, notes_sql))
    phrases_by_note = {note: phrases for note, _, phrases in rows}
    assert (
        "control panel" in phrases_by_note["The small ring is near the control panel."]
    )
    assert phrases_by_note["replaced"] is phrases_by_note[""] is None


@pytest.fixture
def patterned_notes(tmp_path):
    """Write synthetic notes from one template, omitting the last word of each tag from the lexicon."""
    words_by_tag = {
        "O": "tested cleaned replaced checked painted".split(),
        "J": "dusty rusty dirty faulty leaky".split(),
        "N": "valve horn panel gauge relay".split(),
    }
    notes = [
        f"{verb} the {adjective} {noun}."
        for verb, adjective, noun in product(*words_by_tag.values())
    ]
    notes += ["mount the dusty horn.", "cleaned the rusty mount."]
    lexicon = [
        ("the", "O"),
        *((word, tag) for tag, words in words_by_tag.items() for word in words[:-1]),
    ]
    return write_tables(
        tmp_path, lexicon=lexicon, deficiency_stages=[(1, None, note) for note in notes]
    )


def test_out_of_vocabulary_words_are_tagged_from_context(spark, patterned_notes):
    suggestions = collect_rows(
        lexicon_suggestions(spark, patterned_notes).select("word", "tag", "note_count")
    )
    assert sorted(suggestions) == [
        ("leaky", "J", 25),
        ("painted", "O", 25),
        ("relay", "N", 25),
    ]


def test_ambiguous_word_tag_depends_on_context(spark, patterned_notes):
    tables = Tables(spark, patterned_notes)
    mount_tokens_df = tag_in_context(
        distinct_notes(tables), "note", tables.lexicon
    ).where("word = 'mount'")
    assert sorted(collect_rows(mount_tokens_df.select("position", "tag"))) == [
        (0, "O"),
        (3, "N"),
    ]
