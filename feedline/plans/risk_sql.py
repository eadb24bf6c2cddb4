"""Reference SQL (DuckDB dialect) for the risk jobs, over the raw tables.

Each constant states, in plain SQL over the tables ``score_events`` and
``change_envelopes``, what the same-named job in :mod:`feedline.plans.risk`
returns. The tests run both and compare the rows.
"""

# Decoded score records: fields only from a value that is a JSON object; a
# score only when it is a JSON number.
_SCORES = """
score_text AS (
  SELECT "partition", "offset", "timestamp", try(decode(value)) AS v
  FROM score_events WHERE topic = 'risk-events'
),
score_obj AS (
  SELECT *, CASE WHEN json_valid(v) THEN CASE WHEN json_type(v) = 'OBJECT' THEN v END END AS j
  FROM score_text
),
scores AS (
  SELECT "partition", "offset", json_extract_string(j, '$.customer') AS customer,
         CASE WHEN json_type(j, '$.score') IN ('DOUBLE', 'BIGINT', 'UBIGINT', 'HUGEINT')
              THEN CAST(json_extract_string(j, '$.score') AS FLOAT) END AS score
  FROM score_obj
)"""

# Change records with the first member decoded; customers are those with
# both an email and a birthday.
_ENVELOPES = """
env_text AS (
  SELECT "partition", "offset", "timestamp", try(decode(value)) AS v FROM change_envelopes
),
env_obj AS (
  SELECT *, CASE WHEN json_valid(v) THEN CASE WHEN json_type(v) = 'OBJECT' THEN v END END AS j
  FROM env_text
),
env AS (
  SELECT *, j IS NOT NULL AS obj, json_extract(j, '$.zSetEntries') AS entries FROM env_obj
),
env_el AS (
  SELECT *, CASE WHEN json_type(entries) = 'ARRAY'
                 THEN json_extract_string(entries, '$[0].element') END AS element,
            CASE WHEN json_type(entries) = 'ARRAY' THEN json_array_length(entries) ELSE 0 END AS n_entries
  FROM env
),
env_dec AS (
  SELECT *, CASE WHEN regexp_full_match(element, '(?:[A-Za-z0-9+/]{4})*(?:[A-Za-z0-9+/]{2}==|[A-Za-z0-9+/]{3}=)?')
                 THEN try(decode(from_base64(element))) END AS element_text
  FROM env_el
),
el_obj AS (
  SELECT *, CASE WHEN json_valid(element_text)
                 THEN CASE WHEN json_type(element_text) = 'OBJECT' THEN element_text END END AS ej
  FROM env_dec
),
decoded AS (
  SELECT *, ej IS NOT NULL AS el_obj, json_extract_string(ej, '$.email') AS email,
         json_extract_string(ej, '$.birthDay') AS birthDay,
         json_extract_string(ej, '$.customerName') AS customerName,
         json_extract_string(ej, '$.phone') AS phone
  FROM el_obj
),
customers AS (
  SELECT "partition", "offset", "timestamp", email, split_part(birthDay, '-', 1) AS birthYear
  FROM decoded WHERE email IS NOT NULL AND birthDay IS NOT NULL
)"""

RISK_SCORES = f"WITH {_SCORES} SELECT customer, score FROM scores"

CUSTOMER_BIRTH_YEARS = f"WITH {_ENVELOPES} SELECT email, birthYear FROM customers"

RISK_WITH_BIRTH_YEAR = f"""WITH {_SCORES}, {_ENVELOPES}
SELECT s.customer, s.score, c.email, c.birthYear
FROM scores s JOIN customers c ON s.customer = c.email"""

RISK_WITH_LATEST_CUSTOMER = f"""WITH {_SCORES}, {_ENVELOPES},
latest AS (
  SELECT email, arg_max(birthYear, ("timestamp", "partition", "offset")) AS birthYear
  FROM customers GROUP BY email
)
SELECT s.customer, s.score, l.email, l.birthYear
FROM scores s JOIN latest l ON s.customer = l.email"""

UNMATCHED_SCORES = f"""WITH {_SCORES}, {_ENVELOPES}
SELECT s."partition", s."offset", s.customer, s.score FROM scores s
WHERE NOT EXISTS (SELECT 1 FROM customers c WHERE c.email = s.customer)"""

REJECTED_ENVELOPES = f"""WITH {_ENVELOPES}
SELECT "partition", "offset",
       CASE WHEN regexp_full_match(json_extract_string(j, '$.key'),
                     '(?:[A-Za-z0-9+/]{{4}})*(?:[A-Za-z0-9+/]{{2}}==|[A-Za-z0-9+/]{{3}}=)?')
            THEN try(decode(from_base64(json_extract_string(j, '$.key')))) END AS set_name,
       CASE WHEN NOT obj THEN 'bad_envelope'
            WHEN n_entries = 0 THEN 'no_entries'
            WHEN element_text IS NULL THEN 'bad_base64'
            WHEN NOT el_obj THEN 'bad_element'
            ELSE 'missing_fields' END AS reason
FROM decoded WHERE email IS NULL OR birthDay IS NULL"""

PAYLOAD_TO_TEXT = """SELECT "partition", "offset", try(decode(key)) AS key_text,
       try(decode(value)) AS value_text FROM score_events"""

FIRST_ENTRY = f"""WITH {_ENVELOPES} SELECT "partition", "offset", element FROM decoded"""

REQUIRE_FIELDS = f"""WITH {_ENVELOPES}
SELECT "partition", "offset", customerName, email, phone, birthDay
FROM decoded WHERE email IS NOT NULL AND birthDay IS NOT NULL"""

BIRTH_YEAR = f"""WITH {_ENVELOPES}
SELECT "partition", "offset", birthDay, split_part(birthDay, '-', 1) AS birthYear
FROM decoded WHERE email IS NOT NULL AND birthDay IS NOT NULL"""

DECODE_BASE64 = f"""WITH {_ENVELOPES}
SELECT "partition", "offset",
       CASE WHEN regexp_full_match(json_extract_string(j, '$.key'),
                     '(?:[A-Za-z0-9+/]{{4}})*(?:[A-Za-z0-9+/]{{2}}==|[A-Za-z0-9+/]{{3}}=)?')
            THEN try(decode(from_base64(json_extract_string(j, '$.key')))) END AS set_name,
       element_text
FROM decoded"""

# riskDate is the calendar date written at the start of the ISO instant.
PARSE_JSON_PAYLOAD = """WITH score_text AS (
  SELECT "partition", "offset", try(decode(value)) AS v FROM score_events
),
score_obj AS (
  SELECT *, CASE WHEN json_valid(v) THEN CASE WHEN json_type(v) = 'OBJECT' THEN v END END AS j
  FROM score_text
)
SELECT "partition", "offset", json_extract_string(j, '$.customer') AS customer,
       CASE WHEN json_type(j, '$.score') IN ('DOUBLE', 'BIGINT', 'UBIGINT', 'HUGEINT')
            THEN CAST(json_extract_string(j, '$.score') AS FLOAT) END AS score,
       CASE WHEN json_type(j, '$.riskDate') = 'VARCHAR'
            THEN try_cast(left(json_extract_string(j, '$.riskDate'), 10) AS DATE) END AS riskDate,
       CASE WHEN j IS NULL THEN v END AS corrupt
FROM score_obj"""
