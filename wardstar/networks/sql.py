"""DuckDB SQL reference implementations of the network analyses, used for comparison in tests."""

from wardstar.stays.sql import previous_discharges

PATIENT_IDENTITY_GROUPS = """
WITH RECURSIVE traits AS (
    SELECT patient_id, date_of_birth,
           nullif(upper(regexp_replace(mrn, '[^0-9A-Za-z]', '', 'g')), '') AS mrn,
           nullif(lower(trim(first_name, ' ')), '') AS first_name,
           nullif(lower(trim(last_name, ' ')), '') AS last_name
    FROM patients
),
links AS (
    SELECT a.patient_id, b.patient_id AS other FROM traits a JOIN traits b USING (mrn)
    UNION ALL
    SELECT a.patient_id, b.patient_id
    FROM traits a JOIN traits b USING (date_of_birth, first_name, last_name)
),
reachable AS (
    SELECT patient_id, patient_id AS other FROM patients
    UNION
    SELECT reachable.patient_id, links.other
    FROM reachable JOIN links ON links.patient_id = reachable.other
)
SELECT patient_id, min(other) AS master_patient_id, count() AS group_size
FROM reachable
GROUP BY 1
"""

HIDDEN_READMISSIONS = f"""
WITH by_person AS (
    SELECT encounters.* REPLACE (master_patient_id AS patient_id)
    FROM encounters JOIN ({PATIENT_IDENTITY_GROUPS}) USING (patient_id)
)
SELECT encounter_id, person.patient_id AS master_patient_id, person.encounter_date,
       person.previous_discharge_date, person.days_since_last_discharge
FROM ({previous_discharges("by_person")}) person
JOIN ({previous_discharges()}) registration USING (encounter_id)
WHERE person.is_readmission AND NOT registration.is_readmission
"""

HANDOVERS = """
SELECT src, dst, count() AS weight
FROM (
    SELECT lag(provider_id) OVER visits AS src, provider_id AS dst,
           encounter_date <= lag(encounter_date) OVER visits + INTERVAL 720 HOUR AS soon
    FROM encounters SEMI JOIN providers USING (provider_id)
    WHERE patient_id NOTNULL AND encounter_date NOTNULL
    WINDOW visits AS (PARTITION BY patient_id ORDER BY encounter_date, encounter_id)
)
WHERE soon AND src <> dst
GROUP BY ALL
"""

_RANK_ITERATIONS = "".join(f""",
scores_{step + 1} AS MATERIALIZED (
    SELECT counted.*, 0.15 / (FROM size) + 0.85 * (
        coalesce(received, 0)
        + (SELECT coalesce(sum(score), 0) FROM scores_{step} WHERE handovers_out = 0) / (FROM size)
    ) AS score
    FROM counted
    LEFT JOIN (
        SELECT dst AS provider_id, sum(score * weight / handovers_out) AS received
        FROM edges JOIN scores_{step} ON src = provider_id GROUP BY 1
    ) USING (provider_id)
)""" for step in range(20))

PROVIDER_REFERRAL_RANK = f"""
WITH edges AS MATERIALIZED ({HANDOVERS}),
size AS (SELECT count()::DOUBLE FROM providers),
counted AS MATERIALIZED (
    SELECT provider_id,
           (SELECT coalesce(sum(weight), 0) FROM edges WHERE dst = provider_id)::BIGINT
               AS handovers_in,
           (SELECT coalesce(sum(weight), 0) FROM edges WHERE src = provider_id)::BIGINT
               AS handovers_out
    FROM providers
),
scores_0 AS (SELECT *, 1 / (FROM size) AS score FROM counted){_RANK_ITERATIONS}
FROM scores_20
"""
