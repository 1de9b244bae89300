"""Reference DuckDB SQL queries for the note analysis jobs."""

from emberline.plans.sql import FAILURES_CTE, PHRASES_CTE, INSPECTED_DEVICES_CTE

NOUN_PHRASES = f"""WITH {PHRASES_CTE}
SELECT note, stage_count, phrases
FROM (SELECT note, count(*) AS stage_count FROM deficiency_stages GROUP BY note) JOIN note_phrases USING (note)"""

TOP_FAILURE_PHRASES = f"""WITH {PHRASES_CTE}
SELECT failure_types,
       CAST(row_number()
           OVER (PARTITION BY failure_types ORDER BY count(DISTINCT deficiency_id) DESC, phrase) AS INTEGER) AS rank,
       phrase, count(DISTINCT deficiency_id) AS deficiency_count
FROM (SELECT deficiency_id, failure_types, unnest(phrases) AS phrase FROM deficiency_stages
      JOIN note_phrases USING (note))
WHERE COLUMNS(*) IS NOT NULL GROUP BY failure_types, phrase QUALIFY rank <= 10"""

DISTINCTIVE_NOTE_WORDS = r"""
WITH stages AS (SELECT * FROM deficiency_stages WHERE COLUMNS(*) IS NOT NULL),
cases AS (SELECT DISTINCT deficiency_id, failure_types FROM stages),
case_words AS (
    SELECT DISTINCT deficiency_id, failure_types, unnest(regexp_extract_all(lower(note), '\p{L}+')) AS word
    FROM stages),
counts AS (
    SELECT *, (SELECT count(*) FROM cases) AS all_cases
    FROM (SELECT failure_types, word, count(*) AS case_count FROM case_words GROUP BY ALL)
    JOIN (SELECT failure_types, count(*) AS type_cases FROM cases GROUP BY ALL) USING (failure_types)
    JOIN (SELECT word, count(*) AS word_cases FROM case_words GROUP BY ALL) USING (word))
SELECT failure_types, word, case_count, case_count / type_cases AS share,
       case_count / type_cases / (word_cases / all_cases) AS lift
FROM counts WHERE case_count >= 3 AND 100 * case_count >= type_cases
    AND case_count * all_cases >= 2 * type_cases * word_cases"""

NOTE_MODEL_MENTIONS = rf"""WITH {FAILURES_CTE}, {INSPECTED_DEVICES_CTE},
candidates AS (
    SELECT DISTINCT id AS deficiency_id, manufacturer, model
    FROM failures
    JOIN (SELECT DISTINCT building_id, device_type, manufacturer, model
          FROM sightings) USING (building_id, device_type))
SELECT deficiency_id, manufacturer, model, count(DISTINCT note) AS note_count,
       bool_or(manufacturer <> '' AND contains(lower(note), lower(manufacturer))) AS manufacturer_named
FROM candidates JOIN deficiency_stages USING (deficiency_id)
WHERE manufacturer IS NOT NULL AND list_contains(regexp_extract_all(note, '[\p{{L}}\p{{Nd}}-]+'), model) GROUP BY ALL"""
