"""Brute-force DuckDB reference queries for the network jobs that have an exact result."""

from careflow.plans.inputs_sql import AMOUNT_SUM, VALID_ADMISSIONS
from careflow.plans.reports.sql import BED_PANEL_FILLED
from careflow.plans.upkeep.sql import FACILITY_REGISTRY_UPSERT

PATIENT_FLOWS = f"""
SELECT municipio_residencia AS origem, municipio_codigo AS destino, count(*) AS total_internacoes,
    {AMOUNT_SUM} AS valor_total,
    count(*) / sum(count(*)) OVER (PARTITION BY origem) AS share_of_origin,
    count(*) / sum(count(*)) OVER (PARTITION BY destino) AS share_of_destination
FROM ({VALID_ADMISSIONS}) WHERE origem IS NOT NULL AND destino IS NOT NULL GROUP BY 1, 2
"""

_MUNICIPALITIES = f"""
WITH flows AS MATERIALIZED ({PATIENT_FLOWS})
SELECT code,
    (SELECT coalesce(sum(total_internacoes), 0)::BIGINT FROM flows WHERE destino = code) AS treated,
    (SELECT first(destino ORDER BY total_internacoes DESC, destino) FROM flows
        WHERE origem = code AND destino <> code) AS outlet
FROM (SELECT origem AS code FROM flows UNION SELECT destino FROM flows)
"""

CARE_REGIONS = f"""
WITH RECURSIVE places AS MATERIALIZED ({_MUNICIPALITIES}), links AS MATERIALIZED (
    SELECT code AS here, outlet AS there FROM places UNION SELECT outlet, code FROM places
), reached AS (
    SELECT code AS start, code FROM places
    UNION SELECT start, there FROM reached JOIN links ON here = code WHERE there > start
)
SELECT code AS municipio_codigo, outlet AS main_destination, region_code,
    count(*) OVER region AS region_size, (sum(treated) OVER region)::BIGINT AS region_internacoes
FROM places JOIN (SELECT code, min(start) AS region_code FROM reached GROUP BY code) USING (code)
WINDOW region AS (PARTITION BY region_code)
"""

REFERRAL_HIERARCHY = f"""
WITH RECURSIVE places AS MATERIALIZED ({_MUNICIPALITIES}), tree AS MATERIALIZED (
    SELECT p.code, p.treated, o.code AS parent_code
    FROM places p LEFT JOIN places o ON o.code = p.outlet AND o.treated > p.treated
), chains AS (
    SELECT code, code AS above, 0 AS hops FROM tree
    UNION ALL SELECT c.code, parent_code, hops + 1 FROM chains c JOIN tree t ON t.code = above
    WHERE parent_code IS NOT NULL
)
SELECT code AS municipio_codigo, treated, parent_code, hub_code, hops, dependants FROM tree
JOIN (SELECT code, arg_max(above, hops) AS hub_code, max(hops) AS hops FROM chains GROUP BY code)
    USING (code)
JOIN (SELECT above AS code, count(*) - 1 AS dependants FROM chains GROUP BY above) USING (code)
"""

NEAREST_SURGICAL_FACILITY = f"""
WITH located AS MATERIALIZED (
    SELECT cnes, possui_centro_cirurgico AS surgery, radians(latitude) AS north,
        radians(longitude) AS east
    FROM ({FACILITY_REGISTRY_UPSERT}) WHERE abs(latitude) <= 90 AND abs(longitude) <= 180
), distances AS (
    SELECT a.cnes, b.cnes AS other, 2 * 6371 * asin(least(1, sqrt(
        sin((a.north - b.north) / 2) ^ 2
        + cos(a.north) * cos(b.north) * sin((a.east - b.east) / 2) ^ 2))) AS km
    FROM located a JOIN located b ON b.north BETWEEN a.north - 0.01 AND a.north + 0.01
    WHERE a.surgery = 0 AND b.surgery = 1
)
SELECT cnes, first(other ORDER BY km, other) AS nearest_cnes, min(km) AS distance_km
FROM located LEFT JOIN (FROM distances WHERE km <= 50) USING (cnes)
WHERE surgery = 0 GROUP BY cnes
"""

RESIDENT_BED_ACCESS = f"""
WITH places AS MATERIALIZED (
    SELECT municipio_codigo, uf, populacao, radians(latitude) AS north, radians(longitude) AS east
    FROM municipalities JOIN municipality_locations USING (municipio_codigo)
    WHERE populacao > 0 AND abs(latitude) <= 90 AND abs(longitude) <= 180
), hospitals AS MATERIALIZED (
    SELECT cnes, leitos_existentes, radians(latitude) AS north, radians(longitude) AS east
    FROM ({FACILITY_REGISTRY_UPSERT}) JOIN ({BED_PANEL_FILLED}) USING (cnes)
    WHERE comp = 202412 AND leitos_existentes > 0 AND abs(latitude) <= 90 AND abs(longitude) <= 180
), parts AS (
    SELECT municipio_codigo,
        leitos_existentes * populacao / sum(populacao) OVER (PARTITION BY cnes) AS part
    FROM hospitals a JOIN places b ON b.north BETWEEN a.north - 0.01 AND a.north + 0.01
    WHERE 2 * 6371 * asin(least(1, sqrt(sin((a.north - b.north) / 2) ^ 2
        + cos(a.north) * cos(b.north) * sin((a.east - b.east) / 2) ^ 2))) <= 50
)
SELECT municipio_codigo, uf, populacao, count(part) AS hospitals_in_reach,
    coalesce(sum(part), 0) AS leitos_acessiveis,
    1000 * leitos_acessiveis / populacao AS leitos_por_mil
FROM places LEFT JOIN parts USING (municipio_codigo) GROUP BY municipio_codigo, uf, populacao
"""
