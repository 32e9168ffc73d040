"""DuckDB SQL stating what the named jobs return.

Each constant is one self-contained query over views named after the
exported tables (``encounters``, ``patients``, ``conditions``,
``procedures``, ``notes``, ``icd10_codes``).  The tests run them next to the
Spark jobs and compare results; the library itself never executes them.
"""

from __future__ import annotations

# Whitespace: Python's str.isspace() set, as an RE2 character class.
_WS = r"[\t-\r\x{1C}-\x{20}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]"


def _trim_ws(x: str) -> str:
    return f"regexp_replace({x}, '^{_WS}+|{_WS}+$', '', 'g')"


def _normalize_code(x: str) -> str:
    return f"upper({_trim_ws(f'replace({x}, {chr(39)}.{chr(39)}, {chr(39)}{chr(39)})')})"


# DuckDB lower-cases U+0130 to a plain 'i'; the full Unicode mapping gives 'i' + U+0307.
def _strip_boilerplate(x: str) -> str:
    lowered = _trim_ws(f"lower(replace({x}, 'İ', 'i' || chr(775)))")
    phrases = (
        r"this document is confidential|electronically signed by"
        r"|printed on \p{Nd}{1,2}/\p{Nd}{1,2}/\p{Nd}{4}|\[auto-generated\]"
    )
    return f"regexp_replace({lowered}, '(?i)(?:{phrases})[^\\n]*', '', 'g')"


def _collapse_whitespace(x: str) -> str:
    return f"nullif({_trim_ws(f'regexp_replace({x}, {chr(39)}{_WS}+{chr(39)}, {chr(39)} {chr(39)}, {chr(39)}g{chr(39)})')}, '')"


def _normalize_note(x: str) -> str:
    return _collapse_whitespace(_strip_boilerplate(x))


_DATE_TRIM = r"[\x{00}-\x{20}\x{7F}-\x{9F}]"


def _parse_date(x: str) -> str:
    t = f"regexp_replace({x}, '^{_DATE_TRIM}+|{_DATE_TRIM}+$', '', 'g')"
    shape = r"(?s)^([0-9]{4,7})(?:-([0-9]{1,2})(?:-([0-9]{1,2})(?:[T ].*)?)?)?$"
    parts = f"regexp_extract({t}, '{shape}', ['y', 'm', 'd'])"
    return (
        f"(SELECT CASE WHEN regexp_full_match({t}, '{shape}') THEN "
        f"try_cast(p.y || '-' || lpad(coalesce(nullif(p.m, ''), '1'), 2, '0') || '-' "
        f"|| lpad(coalesce(nullif(p.d, ''), '1'), 2, '0') AS DATE) END "
        f"FROM (SELECT unnest({parts})) AS p)"
    )


def _age(visit: str, birth: str) -> str:
    return f"CAST(trunc(date_diff('day', {_parse_date(birth)}, {_parse_date(visit)}) / 365) AS INTEGER)"


def _hash_bucket(k: str) -> str:
    words = [f"CAST(('0x' || substr(md5({k}), {i}, 8)) AS BIGINT)" for i in (1, 9, 17, 25)]
    return f"CAST((36 * {words[0]} + 16 * {words[1]} + 96 * {words[2]} + {words[3]}) % 100 AS INTEGER)"


def _split(k: str) -> str:
    b = _hash_bucket(k)
    return f"CASE WHEN {b} < 70 THEN 'train' WHEN {b} < 85 THEN 'val' ELSE 'test' END"


_ENCOUNTER_TIE_ORDER = (
    "_ingestion_timestamp DESC, START NULLS FIRST, STOP NULLS FIRST, PATIENT NULLS FIRST, "
    "ORGANIZATION NULLS FIRST, PROVIDER NULLS FIRST, ENCOUNTER_CLASS NULLS FIRST, CODE NULLS FIRST, "
    "DESCRIPTION NULLS FIRST, TOTAL_CLAIM_COST NULLS FIRST, REASONCODE NULLS FIRST, "
    "_source_path NULLS FIRST, CAST(ingestion_date AS VARCHAR) NULLS FIRST"
)
_PATIENT_TIE_ORDER = (
    "_ingestion_timestamp DESC, BIRTHDATE NULLS FIRST, DEATHDATE NULLS FIRST, GENDER NULLS FIRST, "
    "STATE NULLS FIRST, ZIP NULLS FIRST, _source_path NULLS FIRST, CAST(ingestion_date AS VARCHAR) NULLS FIRST"
)
_BASE = {t: t for t in ("encounters", "patients", "conditions", "procedures", "notes")}


def _latest_encounters(src: dict = _BASE, sfx: str = "") -> str:
    return f"""latest_encounters{sfx} AS (
    SELECT * EXCLUDE (rn) FROM (
        SELECT *, row_number() OVER (PARTITION BY Id ORDER BY {_ENCOUNTER_TIE_ORDER}) AS rn
        FROM {src['encounters']} WHERE Id IS NOT NULL AND PATIENT IS NOT NULL AND START IS NOT NULL
    ) WHERE rn = 1
)"""


def _valid_conditions(src: dict = _BASE, sfx: str = "") -> str:
    return f"""valid_conditions{sfx} AS (
    SELECT * FROM {src['conditions']}
    WHERE {_normalize_code('CODE')} IN (SELECT code FROM icd10_codes WHERE code IS NOT NULL)
)"""


def _label_sets(src: dict = _BASE, sfx: str = "") -> str:
    return f"""dx{sfx} AS (
    SELECT ENCOUNTER, list_sort(list(DISTINCT CODE)) AS icd10_labels FROM valid_conditions{sfx} GROUP BY ENCOUNTER
),
px{sfx} AS (
    SELECT ENCOUNTER,
           coalesce(list_sort(list(DISTINCT CODE) FILTER (WHERE CODE IS NOT NULL)), []) AS cpt_labels
    FROM {src['procedures']} GROUP BY ENCOUNTER
)"""


def _training_set(src: dict = _BASE, sfx: str = "", deduped: bool = False) -> str:
    patients = f"latest_patients{sfx}" if deduped else src["patients"]
    notes = f"distinct_clean_notes{sfx}" if deduped else f"clean_notes{sfx}"
    return f"""clean_notes{sfx} AS (
    SELECT encounter_id, {_normalize_note('note_text')} AS clinical_note FROM {src['notes']}
),
distinct_clean_notes{sfx} AS (SELECT DISTINCT encounter_id, clinical_note FROM clean_notes{sfx}),
latest_patients{sfx} AS (
    SELECT * EXCLUDE (rn) FROM (
        SELECT *, row_number() OVER (PARTITION BY Id ORDER BY {_PATIENT_TIE_ORDER}) AS rn
        FROM {src['patients']} WHERE Id IS NOT NULL
    ) WHERE rn = 1
),
{_latest_encounters(src, sfx)},
{_valid_conditions(src, sfx)},
{_label_sets(src, sfx)},
training_set{sfx} AS (
    SELECT v.Id AS encounter_id, v.PATIENT AS patient_id, {_age('v.START', 'p.BIRTHDATE')} AS patient_age,
           v.ENCOUNTER_CLASS AS visit_type, v.ORGANIZATION AS organization, n.clinical_note,
           dx.icd10_labels, px.cpt_labels, {_split('v.Id')} AS split
    FROM latest_encounters{sfx} v
    LEFT JOIN {patients} p ON p.Id = v.PATIENT
    JOIN {notes} n ON n.encounter_id = v.Id AND n.clinical_note IS NOT NULL
    LEFT JOIN dx{sfx} dx ON dx.ENCOUNTER = v.Id
    LEFT JOIN px{sfx} px ON px.ENCOUNTER = v.Id
)"""


_TRAINING_SET_CTES = "WITH " + _training_set()

TRAINING_SET_SQL = _TRAINING_SET_CTES + "\nSELECT * FROM training_set"

TRAINING_SET_DEDUPED_SQL = "WITH " + _training_set(deduped=True) + "\nSELECT * FROM training_set"

TRAINING_SET_BY_PATIENT_SQL = (
    _TRAINING_SET_CTES + f"\nSELECT * EXCLUDE (split), {_split('patient_id')} AS split FROM training_set"
)

_BEFORE_CUTOFF = {
    t: f"(SELECT * FROM {t} WHERE _ingestion_timestamp < TIMESTAMPTZ '2024-02-12 00:00:00+00')" for t in _BASE
}

VERSION_DIFF_SQL = (
    "WITH " + _training_set(_BEFORE_CUTOFF, "_before") + ",\n" + _training_set(_BASE, "_after") + """,
before AS (SELECT encounter_id, count(*) AS n, max(split) AS split FROM training_set_before GROUP BY 1),
after AS (SELECT encounter_id, count(*) AS n, max(split) AS split FROM training_set_after GROUP BY 1)
SELECT coalesce(b.encounter_id, a.encounter_id) AS encounter_id,
       CASE WHEN b.n IS NULL THEN 'added' WHEN a.n IS NULL THEN 'removed' ELSE 'kept' END AS status,
       coalesce(b.n, 0) AS rows_before, coalesce(a.n, 0) AS rows_after,
       b.split AS split_before, a.split AS split_after
FROM before b FULL OUTER JOIN after a ON a.encounter_id = b.encounter_id"""
)

SPLIT_COUNTS_SQL = _TRAINING_SET_CTES + "\nSELECT split, count(*) AS rows FROM training_set GROUP BY split"

SPLIT_COUNTS_ORDERED_SQL = SPLIT_COUNTS_SQL + " ORDER BY split"

PATIENT_SPLIT_LEAKAGE_SQL = _TRAINING_SET_CTES + """
SELECT patient_id, list_sort(list(DISTINCT split)) AS splits, count(DISTINCT encounter_id) AS encounters
FROM training_set WHERE patient_id IS NOT NULL GROUP BY patient_id HAVING count(DISTINCT split) >= 2"""

DATASET_SUMMARY_SQL = _TRAINING_SET_CTES + """
SELECT split, count(*) AS rows, count(DISTINCT encounter_id) AS encounters,
       count(DISTINCT patient_id) AS patients, count(*) FILTER (WHERE patient_age IS NULL) AS null_age,
       count(*) FILTER (WHERE icd10_labels IS NULL) AS null_icd10,
       count(*) FILTER (WHERE cpt_labels IS NULL) AS null_cpt,
       count(*) FILTER (WHERE len(cpt_labels) = 0) AS empty_cpt
FROM training_set GROUP BY split"""

AGE_BANDS_SQL = _TRAINING_SET_CTES + """
SELECT split, band, count(*) AS rows, count(DISTINCT encounter_id) AS encounters FROM (
    SELECT *, CASE WHEN patient_age IS NULL THEN 'unknown' WHEN patient_age < 0 THEN 'negative'
                   WHEN patient_age < 18 THEN '0-17' WHEN patient_age < 40 THEN '18-39'
                   WHEN patient_age < 65 THEN '40-64' ELSE '65+' END AS band
    FROM training_set
) GROUP BY split, band"""

LABEL_FREQUENCIES_SQL = _TRAINING_SET_CTES + """
SELECT split, label, count(*) AS rows, count(DISTINCT encounter_id) AS encounters FROM (
    SELECT split, encounter_id, unnest(icd10_labels) AS label FROM training_set WHERE icd10_labels IS NOT NULL
) GROUP BY split, label"""

WRITTEN_ROW_COUNTS_SQL = _TRAINING_SET_CTES + """
SELECT 'encounters' AS table_name, count(*) AS rows FROM encounters
UNION ALL SELECT 'patients', count(*) FROM patients
UNION ALL SELECT 'conditions', count(*) FROM conditions
UNION ALL SELECT 'procedures', count(*) FROM procedures
UNION ALL SELECT 'notes', count(*) FROM notes
UNION ALL SELECT 'gold', count(*) FROM training_set"""

LATEST_ENCOUNTERS_SQL = "WITH " + _latest_encounters() + "\nSELECT * FROM latest_encounters"

LATEST_PATIENTS_SQL = _TRAINING_SET_CTES + "\nSELECT * FROM latest_patients"

REQUIRED_FIELDS_SQL = "SELECT * FROM encounters WHERE Id IS NOT NULL AND PATIENT IS NOT NULL AND START IS NOT NULL"

NOTES_WITH_TEXT_SQL = "SELECT * FROM notes WHERE note_text IS NOT NULL AND trim(note_text, ' ') <> ''"

MISSING_REQUIRED_COUNT_SQL = (
    "SELECT count(*) AS rows FROM encounters WHERE Id IS NULL OR PATIENT IS NULL OR START IS NULL"
)

DUPLICATE_ENCOUNTERS_COUNT_SQL = (
    "SELECT count(*) - count(DISTINCT Id) AS rows FROM encounters "
    "WHERE Id IS NOT NULL AND PATIENT IS NOT NULL AND START IS NOT NULL"
)

NOTE_COPIES_SQL = """
SELECT encounter_id, note_text, min(_ingestion_timestamp) AS first_loaded, count(*) AS copies
FROM notes GROUP BY encounter_id, note_text"""

INVALID_CODES_COUNT_SQL = f"""
SELECT count(*) AS rows FROM conditions
WHERE CODE IS NULL OR {_normalize_code('CODE')} NOT IN (SELECT code FROM icd10_codes WHERE code IS NOT NULL)"""

SILVER_AUDIT_SQL = f"""
SELECT 'missing_required' AS metric, ({MISSING_REQUIRED_COUNT_SQL}) AS rows
UNION ALL SELECT 'duplicates', ({DUPLICATE_ENCOUNTERS_COUNT_SQL})
UNION ALL SELECT 'invalid_codes', ({INVALID_CODES_COUNT_SQL})"""

VALID_CONDITIONS_SQL = "WITH " + _valid_conditions() + "\nSELECT * FROM valid_conditions"

INVALID_CODE_FREQUENCIES_SQL = f"""
SELECT {_normalize_code('CODE')} AS code_normalized, count(*) AS rows,
       count(DISTINCT ENCOUNTER) AS encounters, count(DISTINCT CODE) AS spellings
FROM conditions
WHERE CODE IS NULL OR {_normalize_code('CODE')} NOT IN (SELECT code FROM icd10_codes WHERE code IS NOT NULL)
GROUP BY 1"""

CODE_LIST_DEFECTS_SQL = f"""
SELECT code, count(*) AS listed, code = {_normalize_code('code')} AS matchable
FROM icd10_codes WHERE code IS NOT NULL GROUP BY code
HAVING count(*) > 1 OR code <> {_normalize_code('code')}"""

CODE_LIST_SQL = "SELECT DISTINCT code FROM icd10_codes WHERE code IS NOT NULL"

GOLD_RECORD_SQL = (
    "SELECT Id AS encounter_id, PATIENT AS patient_id, ENCOUNTER_CLASS AS visit_type, "
    "ORGANIZATION AS organization FROM encounters"
)

BIRTHDATES_SQL = """
SELECT e.Id, e.PATIENT, e.START, p.BIRTHDATE FROM encounters e LEFT JOIN patients p ON p.Id = e.PATIENT"""

AGES_SQL = f"""
SELECT e.Id, e.START, p.BIRTHDATE, {_age('e.START', 'p.BIRTHDATE')} AS patient_age
FROM encounters e JOIN patients p ON p.Id = e.PATIENT"""

DIAGNOSIS_LABELS_SQL = "WITH " + _valid_conditions() + ",\n" + _label_sets() + "\nSELECT * FROM dx"

PROCEDURE_LABELS_SQL = "WITH " + _valid_conditions() + ",\n" + _label_sets() + "\nSELECT * FROM px"

NORMALIZED_LABELS_SQL = f"""
SELECT ENCOUNTER, list_sort(list(DISTINCT {_normalize_code('CODE')})) AS icd10_labels FROM conditions
WHERE {_normalize_code('CODE')} IN (SELECT {_normalize_code('code')} FROM icd10_codes)
GROUP BY ENCOUNTER"""

VISIT_LABELS_SQL = (
    "WITH " + _latest_encounters() + ",\n" + _valid_conditions() + ",\n" + _label_sets() + """
SELECT v.Id, dx.icd10_labels, px.cpt_labels FROM latest_encounters v
LEFT JOIN dx ON dx.ENCOUNTER = v.Id LEFT JOIN px ON px.ENCOUNTER = v.Id"""
)

VISIT_NOTES_SQL = "WITH " + _latest_encounters() + """
SELECT v.Id AS encounter_id, n.note_text FROM latest_encounters v LEFT JOIN notes n ON n.encounter_id = v.Id"""

NORMALIZED_CODES_SQL = f"SELECT CODE, {_normalize_code('CODE')} AS code_normalized FROM (SELECT DISTINCT CODE FROM conditions)"

NORMALIZED_NOTES_SQL = (
    f"SELECT note_text, {_normalize_note('note_text')} AS normalized FROM (SELECT DISTINCT note_text FROM notes)"
)

STRIPPED_NOTES_SQL = (
    f"SELECT note_text, {_strip_boilerplate('note_text')} AS stripped FROM (SELECT DISTINCT note_text FROM notes)"
)

COLLAPSED_NOTES_SQL = (
    f"SELECT note_text, {_collapse_whitespace('note_text')} AS collapsed FROM (SELECT DISTINCT note_text FROM notes)"
)

VISIT_DATES_SQL = f"SELECT START, {_parse_date('START')} AS visit_date FROM (SELECT DISTINCT START FROM encounters)"

HASH_BUCKETS_SQL = f"SELECT Id, {_hash_bucket('Id')} AS bucket FROM (SELECT DISTINCT Id FROM encounters WHERE Id IS NOT NULL)"

SPLITS_SQL = f"SELECT Id, {_split('Id')} AS split FROM (SELECT DISTINCT Id FROM encounters WHERE Id IS NOT NULL)"

_KEYED = (
    ("encounters", "Id"), ("patients", "Id"), ("conditions", "ENCOUNTER"),
    ("procedures", "ENCOUNTER"), ("notes", "encounter_id"),
)

LOAD_VOLUMES_SQL = "\nUNION ALL\n".join(
    f"""SELECT '{t}' AS table_name, ingestion_date, max(_ingestion_timestamp) AS loaded_at, count(*) AS rows,
       count(DISTINCT {k}) AS distinct_keys,
       count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM {t} d WHERE d.ingestion_date = o.ingestion_date))
           AS exact_repeats
FROM {t} o GROUP BY ingestion_date"""
    for t, k in _KEYED
)

MALFORMED_DATES_SQL = "\nUNION ALL\n".join(
    f"""SELECT '{t}' AS table_name, '{c}' AS column_name, count(*) AS rows,
       count(*) FILTER (WHERE {c} IS NULL) AS null_values,
       count(*) FILTER (WHERE {c} IS NOT NULL AND {_parse_date(c)} IS NULL) AS malformed,
       count(DISTINCT {c}) FILTER (WHERE {c} IS NOT NULL AND {_parse_date(c)} IS NULL) AS distinct_malformed
FROM {t}"""
    for t, c in (("encounters", "START"), ("encounters", "STOP"), ("patients", "BIRTHDATE"), ("patients", "DEATHDATE"))
)

ORPHAN_ROWS_SQL = "\nUNION ALL\n".join(
    f"""SELECT '{t}' AS table_name, count(*) AS rows, count(DISTINCT {k}) AS keys FROM {t}
WHERE {k} IS NULL OR {k} NOT IN (SELECT Id FROM encounters WHERE Id IS NOT NULL)"""
    for t, k in (("conditions", "ENCOUNTER"), ("procedures", "ENCOUNTER"), ("notes", "encounter_id"))
)

UNKNOWN_PATIENT_VISITS_SQL = "WITH " + _latest_encounters() + """
SELECT Id, PATIENT, ingestion_date FROM latest_encounters
WHERE PATIENT NOT IN (SELECT Id FROM patients WHERE Id IS NOT NULL)"""

NEGATIVE_AGE_VISITS_SQL = "WITH " + _latest_encounters() + f""",
births AS (
    SELECT DISTINCT Id, {_parse_date('BIRTHDATE')} AS birth_date FROM patients
    WHERE Id IS NOT NULL AND BIRTHDATE IS NOT NULL
)
SELECT v.Id, v.PATIENT, {_parse_date('v.START')} AS visit_date, b.birth_date,
       CAST(trunc(date_diff('day', b.birth_date, {_parse_date('v.START')}) / 365) AS INTEGER) AS patient_age
FROM latest_encounters v JOIN births b ON b.Id = v.PATIENT
WHERE b.birth_date IS NOT NULL AND {_parse_date('v.START')} < b.birth_date"""

_SOURCE_COLUMNS = (
    "Id", "START", "STOP", "PATIENT", "ORGANIZATION", "PROVIDER", "ENCOUNTER_CLASS",
    "CODE", "DESCRIPTION", "TOTAL_CLAIM_COST", "REASONCODE",
)

REEXPORTED_VISITS_SQL = f"""
SELECT Id, count(*) AS rows,
       count(DISTINCT ({', '.join(_SOURCE_COLUMNS)})) AS versions,
       list_sort(list_filter([{', '.join(
           f"CASE WHEN count(DISTINCT coalesce({c}, chr(0) || 'null')) >= 2 THEN '{c}' END" for c in _SOURCE_COLUMNS
       )}], lambda x: x IS NOT NULL)) AS changed_columns
FROM encounters WHERE Id IS NOT NULL AND PATIENT IS NOT NULL AND START IS NOT NULL
GROUP BY Id HAVING count(*) >= 2"""

NOTE_CLEANING_EFFECT_SQL = f"""
SELECT ingestion_date, count(*) AS rows,
       count(*) FILTER (WHERE raw IS NULL) AS null_in,
       count(*) FILTER (WHERE raw IS NOT NULL AND clean IS NULL) AS emptied,
       count(*) FILTER (WHERE raw IS NOT NULL AND clean IS NOT NULL AND raw <> clean) AS changed,
       count(*) FILTER (WHERE raw IS NOT NULL AND clean IS NOT NULL AND raw = clean) AS unchanged,
       coalesce(sum(length(raw) - length(clean)) FILTER (WHERE raw IS NOT NULL AND clean IS NOT NULL), 0)
           AS chars_removed
FROM (SELECT ingestion_date, note_text AS raw, {_normalize_note('note_text')} AS clean FROM notes)
GROUP BY ingestion_date"""

TOP_DIAGNOSIS_CODES_SQL = "WITH " + _valid_conditions() + f"""
SELECT {_normalize_code('CODE')} AS code_normalized, count(*) AS rows_estimate FROM valid_conditions
GROUP BY 1 ORDER BY rows_estimate DESC, code_normalized LIMIT 20"""

VISIT_TYPE_VALUES_SQL = f"""
SELECT ENCOUNTER_CLASS AS raw_value, lower({_trim_ws('ENCOUNTER_CLASS')}) AS visit_type, count(*) AS rows,
       count(DISTINCT Id) AS visits
FROM encounters GROUP BY ENCOUNTER_CLASS"""

ORGANIZATION_SPLIT_BALANCE_SQL = _TRAINING_SET_CTES + """
SELECT organization, split, count(*) AS rows, count(DISTINCT encounter_id) AS encounters,
       count(DISTINCT patient_id) AS patients
FROM training_set GROUP BY organization, split"""

NOTE_COVERAGE_SQL = "WITH " + _latest_encounters() + f""",
per_visit AS (
    SELECT encounter_id, max(CASE WHEN {_normalize_note('note_text')} IS NOT NULL THEN 1 ELSE 0 END) AS usable
    FROM notes GROUP BY encounter_id
)
SELECT v.ORGANIZATION AS organization, count(*) AS visits,
       count(*) FILTER (WHERE p.usable = 1) AS with_usable_note,
       count(*) FILTER (WHERE p.usable = 0) AS only_unusable_notes,
       count(*) FILTER (WHERE p.usable IS NULL) AS without_notes
FROM latest_encounters v LEFT JOIN per_visit p ON p.encounter_id = v.Id
GROUP BY v.ORGANIZATION"""

NOTE_LENGTH_OUTLIERS_SQL = f"""
SELECT ingestion_date, encounter_id, raw_chars, clean_chars FROM (
    SELECT ingestion_date, encounter_id, length(note_text) AS raw_chars,
           length({_normalize_note('note_text')}) AS clean_chars
    FROM notes
) WHERE clean_chars >= 20000"""

LABEL_DRIFT_SQL = "WITH " + _training_set(_BEFORE_CUTOFF, "_before") + ",\n" + _training_set(_BASE, "_after") + """,
a AS (SELECT split, label, count(*) AS n FROM (SELECT split, unnest(icd10_labels) AS label FROM training_set_before) GROUP BY ALL),
b AS (SELECT split, label, count(*) AS n FROM (SELECT split, unnest(icd10_labels) AS label FROM training_set_after) GROUP BY ALL),
ta AS (SELECT split, count(*) AS n FROM training_set_before GROUP BY split),
tb AS (SELECT split, count(*) AS n FROM training_set_after GROUP BY split),
keys AS (SELECT split, label FROM a UNION SELECT split, label FROM b)
SELECT k.split, k.label, coalesce(a.n, 0), coalesce(b.n, 0), coalesce(b.n, 0) - coalesce(a.n, 0),
       coalesce(a.n, 0) / ta.n, coalesce(b.n, 0) / tb.n
FROM keys k LEFT JOIN a USING (split, label) LEFT JOIN b USING (split, label)
LEFT JOIN ta ON ta.split = k.split LEFT JOIN tb ON tb.split = k.split"""

IMPLAUSIBLE_AGES_SQL = f"""WITH {_latest_encounters()},
births AS (
    SELECT DISTINCT Id, 'patients' AS source_table, BIRTHDATE FROM patients
    UNION ALL SELECT DISTINCT Id, 'registry_patients', BIRTHDATE FROM registry_patients
)
SELECT * FROM (
    SELECT v.Id, v.PATIENT, v.START, b.source_table, b.BIRTHDATE, {_age('v.START', 'b.BIRTHDATE')} AS patient_age
    FROM latest_encounters v JOIN births b ON b.Id = v.PATIENT
) WHERE patient_age > 120"""


def _exact_time(x: str) -> str:
    t = _trim_ws(x)
    return f"""CASE WHEN {t} LIKE '0000%' THEN NULL
        WHEN regexp_full_match({t}, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}') THEN try_cast({t} || ' 00:00:00+00' AS TIMESTAMPTZ)
        WHEN regexp_full_match({t}, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}[T ][0-9]{{2}}:[0-9]{{2}}:[0-9]{{2}}') THEN try_cast({t} || '+00' AS TIMESTAMPTZ)
        WHEN regexp_full_match({t}, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}[T ][0-9]{{2}}:[0-9]{{2}}:[0-9]{{2}}(Z|[+-][0-9]{{2}}:[0-9]{{2}})') THEN try_cast({t} AS TIMESTAMPTZ)
    END"""


TYPED_VISITS_SQL = f"""WITH {_latest_encounters()},
typed AS (
    SELECT *, {_exact_time('START')} AS a, {_exact_time('STOP')} AS b,
           CASE WHEN regexp_full_match({_trim_ws('TOTAL_CLAIM_COST')}, '-?[0-9]{{1,10}}([.][0-9]{{1,2}})?')
                THEN CAST({_trim_ws('TOTAL_CLAIM_COST')} AS DECIMAL(12, 2)) END AS c
    FROM latest_encounters
)
SELECT Id, PATIENT, a, b, c, list_filter([CASE WHEN START IS NOT NULL AND a IS NULL THEN 'START' END,
    CASE WHEN STOP IS NOT NULL AND b IS NULL THEN 'STOP' END,
    CASE WHEN TOTAL_CLAIM_COST IS NOT NULL AND c IS NULL THEN 'TOTAL_CLAIM_COST' END], lambda x: x IS NOT NULL)
FROM typed"""

VISIT_HISTORY_SQL = f"""WITH {_latest_encounters()}, {_valid_conditions()},
kept AS (SELECT Id, PATIENT, {_parse_date('START')} AS d FROM latest_encounters),
history AS (
    SELECT v.Id, count(*) AS n, max(p.d) AS last FROM kept v JOIN kept p ON p.PATIENT = v.PATIENT AND p.d < v.d GROUP BY v.Id
),
labels AS (
    SELECT v.Id, list_sort(list(DISTINCT c.CODE)) AS codes FROM kept v JOIN kept p ON p.PATIENT = v.PATIENT AND p.d < v.d
    JOIN valid_conditions c ON c.ENCOUNTER = p.Id GROUP BY v.Id
)
SELECT k.Id, k.PATIENT, k.d, CASE WHEN k.d IS NOT NULL THEN coalesce(h.n, 0) END, date_diff('day', h.last, k.d),
       CASE WHEN k.d IS NOT NULL THEN coalesce(l.codes, []) END
FROM kept k LEFT JOIN history h ON h.Id = k.Id LEFT JOIN labels l ON l.Id = k.Id"""

READMISSIONS_SQL = f"""WITH {_latest_encounters()},
stays AS (
    SELECT Id, PATIENT, ORGANIZATION, {_parse_date('START')} AS a, {_parse_date('STOP')} AS d
    FROM latest_encounters WHERE lower({_trim_ws('ENCOUNTER_CLASS')}) = 'inpatient'
),
followed AS (
    SELECT DISTINCT s.Id FROM stays s JOIN stays n ON n.PATIENT = s.PATIENT AND n.Id <> s.Id
    WHERE date_diff('day', s.d, n.a) BETWEEN 1 AND 30
)
SELECT ORGANIZATION, count(*), count(f.Id), count(f.Id) / count(*)
FROM stays s LEFT JOIN followed f ON f.Id = s.Id WHERE s.d IS NOT NULL GROUP BY ORGANIZATION"""

COOCCURRENCE_SQL = f"""WITH labels AS (
    SELECT DISTINCT ENCOUNTER AS e, {_normalize_code('CODE')} AS label FROM conditions
    WHERE ENCOUNTER IS NOT NULL AND {_normalize_code('CODE')} IN (SELECT {_normalize_code('code')} FROM icd10_codes)
),
single AS (SELECT label, count(*) AS n FROM labels GROUP BY label)
SELECT a.label, b.label, count(*), any_value(x.n), any_value(y.n) FROM labels a JOIN labels b ON a.e = b.e AND a.label < b.label
JOIN single x ON x.label = a.label JOIN single y ON y.label = b.label GROUP BY a.label, b.label"""

_TIMED_VISITS = f"""{_latest_encounters()},
timed AS (
    SELECT Id, PATIENT, ENCOUNTER_CLASS, ORGANIZATION, s, greatest(s, e) AS e
    FROM (SELECT *, {_exact_time('START')} AS s, {_exact_time('STOP')} AS e FROM latest_encounters) WHERE s IS NOT NULL
)"""

PATIENT_TIMELINE_SQL = f"""WITH {_TIMED_VISITS},
dx AS ({NORMALIZED_LABELS_SQL}),
events AS (
    SELECT PATIENT, s, Id, 1 AS kind, 'visit' AS event_type, ENCOUNTER_CLASS AS code FROM timed
    UNION ALL SELECT PATIENT, s, Id, 2, 'diagnosis', unnest(icd10_labels) FROM timed JOIN dx ON dx.ENCOUNTER = Id
    UNION ALL SELECT * FROM (
        SELECT DISTINCT t.PATIENT, s, t.Id, 3, 'procedure', p.CODE FROM timed t JOIN procedures p ON p.ENCOUNTER = t.Id WHERE p.CODE IS NOT NULL
    )
)
SELECT PATIENT, row_number() OVER (PARTITION BY PATIENT ORDER BY s, Id, kind, code), s, Id, event_type, code FROM events"""

# An episode begins where no earlier visit reaches to within a day; a visit is in the last one begun.
CARE_EPISODES_SQL = f"""WITH {_TIMED_VISITS},
begun AS (
    SELECT DISTINCT PATIENT, s FROM timed t WHERE NOT EXISTS (
        SELECT 1 FROM timed o WHERE o.PATIENT = t.PATIENT AND o.s < t.s AND o.e + INTERVAL 24 HOURS >= t.s
    )
),
placed AS (SELECT t.*, (SELECT max(b.s) FROM begun b WHERE b.PATIENT = t.PATIENT AND b.s <= t.s) AS episode FROM timed t)
SELECT PATIENT, min(s), max(e), count(*), count(DISTINCT ORGANIZATION) FROM placed GROUP BY PATIENT, episode"""

FUTURE_DIAGNOSES_SQL = f"""WITH {_latest_encounters()},
dx AS ({NORMALIZED_LABELS_SQL}),
kept AS (SELECT * FROM (SELECT Id, PATIENT, {_parse_date('START')} AS d FROM latest_encounters) WHERE d IS NOT NULL),
labels AS (SELECT PATIENT, d, unnest(icd10_labels) AS label FROM kept JOIN dx ON dx.ENCOUNTER = Id),
later AS (
    SELECT v.Id, list_sort(list(DISTINCT l.label)) AS new_labels FROM kept v
    JOIN labels l ON l.PATIENT = v.PATIENT AND date_diff('day', v.d, l.d) BETWEEN 1 AND 365
    WHERE NOT EXISTS (SELECT 1 FROM labels o WHERE o.PATIENT = v.PATIENT AND o.label = l.label AND o.d <= v.d)
    GROUP BY v.Id
)
SELECT k.Id, k.PATIENT, k.d, coalesce(l.new_labels, []),
       date_diff('day', k.d, (SELECT CAST(max(_ingestion_timestamp) AT TIME ZONE 'UTC' AS DATE) FROM encounters)) >= 365
FROM kept k LEFT JOIN later l ON l.Id = k.Id"""

RECORD_VERSIONS_SQL = f"""WITH loaded AS (
    SELECT * FROM (
        SELECT *, row_number() OVER (PARTITION BY Id, _ingestion_timestamp ORDER BY {_PATIENT_TIE_ORDER}) AS rn FROM patients WHERE Id IS NOT NULL
    ) WHERE rn = 1
),
compared AS (
    SELECT *, concat_ws('|', coalesce('=' || BIRTHDATE, '-'), coalesce('=' || DEATHDATE, '-'), coalesce('=' || GENDER, '-'),
                        coalesce('=' || STATE, '-'), coalesce('=' || ZIP, '-')) AS known FROM loaded
),
begun AS (
    SELECT * FROM (SELECT *, lag(known) OVER (PARTITION BY Id ORDER BY _ingestion_timestamp) AS before FROM compared)
    WHERE before IS DISTINCT FROM known
)
SELECT Id, BIRTHDATE, DEATHDATE, GENDER, STATE, ZIP, _ingestion_timestamp,
       lead(_ingestion_timestamp) OVER (PARTITION BY Id ORDER BY _ingestion_timestamp) FROM begun"""

CODE_CORRECTIONS_SQL = f"""WITH rejected AS (
    SELECT {_normalize_code('CODE')} AS c, count(*) AS n FROM conditions
    WHERE CODE IS NOT NULL AND {_normalize_code('CODE')} NOT IN (SELECT code FROM icd10_codes WHERE code IS NOT NULL) GROUP BY 1
),
listed AS (SELECT DISTINCT {_normalize_code('code')} AS s FROM icd10_codes WHERE code IS NOT NULL),
near AS (SELECT c, s, damerau_levenshtein(c, s) AS errors FROM rejected JOIN listed ON damerau_levenshtein(c, s) <= 1)
SELECT r.c, r.n, x.s, x.errors FROM rejected r
LEFT JOIN (SELECT * FROM near QUALIFY errors = min(errors) OVER (PARTITION BY c)) x ON x.c = r.c"""
