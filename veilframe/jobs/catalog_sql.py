"""DuckDB reference queries for the catalog jobs."""

from veilframe.jobs.rules_sql import redacted, is_secret_name_sql
from veilframe.jobs.tables_sql import LISTED_RELATIONS

_FK_GRAPH_CTES = f"""
listed AS {LISTED_RELATIONS}, links AS (
    SELECT DISTINCT table_id AS child, ref_table_id AS parent FROM catalog_columns
    WHERE table_id <> ref_table_id
        AND table_id IN (SELECT table_id FROM listed) AND ref_table_id IN (SELECT table_id FROM listed)
), neighbours AS (
    SELECT child AS here, parent AS there FROM links UNION SELECT parent, child FROM links
)"""

RELATION_DESCRIPTIONS = f"""
WITH declared AS (
    SELECT own.table_id,
        list(struct_pack(
            name := column_name, data_type, nullable := is_nullable = 'YES', column_default, max_length
        ) ORDER BY ordinal) AS column_list,
        list(column_name ORDER BY pk_position, ordinal) FILTER (pk_position IS NOT NULL) AS primary_key,
        list(struct_pack(
            from_column := column_name, to_table := schema_name || '.' || table_name, to_column := ref_column
        ) ORDER BY ordinal) FILTER (target.table_id IS NOT NULL) AS foreign_keys
    FROM catalog_columns AS own LEFT JOIN catalog_tables AS target ON ref_table_id = target.table_id
    GROUP BY own.table_id
)
SELECT table_id, schema_name || '.' || table_name AS qualified_name, coalesce(column_list, []) AS column_list,
    coalesce(primary_key, []) AS primary_key, coalesce(foreign_keys, []) AS foreign_keys
FROM {LISTED_RELATIONS} LEFT JOIN declared USING (table_id)
"""

SECRET_COLUMNS = f"""
SELECT table_id, ordinal, schema_name, table_name, column_name, data_type
FROM catalog_columns JOIN {LISTED_RELATIONS} USING (table_id)
WHERE {is_secret_name_sql("column_name")}
"""

SCRUBBED_CATALOG_TEXT = f"""
SELECT table_id, place, ordinal, {redacted("raw")} AS redacted_text
FROM (
    SELECT table_id, 'comment' AS place, 0 AS ordinal, table_comment AS raw FROM catalog_tables
    UNION ALL SELECT table_id, 'default', ordinal, column_default FROM catalog_columns
)
WHERE redacted_text <> raw
"""

DISTANCES_TO_SECRETS = f"""
WITH RECURSIVE {_FK_GRAPH_CTES}, reached (table_id, hops, nearest_table_id) USING KEY (table_id) AS (
    SELECT DISTINCT table_id, 0, table_id FROM ({SECRET_COLUMNS})
    UNION ALL
    SELECT there, min(hops) + 1, min(nearest_table_id) FROM reached JOIN neighbours ON table_id = here
    WHERE there NOT IN (SELECT table_id FROM recurring.reached) GROUP BY there
)
SELECT table_id, hops, nearest_table_id FROM listed LEFT JOIN reached USING (table_id)
"""

CONNECTED_COMPONENTS = f"""
WITH RECURSIVE {_FK_GRAPH_CTES}, reached (table_id, origin) AS (
    SELECT table_id, table_id FROM listed
    UNION SELECT there, origin FROM reached JOIN neighbours ON table_id = here WHERE there > origin
)
SELECT table_id, min(origin) AS group_id, count(*) OVER (PARTITION BY min(origin)) AS group_size
FROM reached GROUP BY table_id
"""

COPY_LEVELS = f"""
WITH RECURSIVE {_FK_GRAPH_CTES}, ancestors (child, ancestor) AS (
    FROM links UNION SELECT ancestors.child, parent FROM ancestors JOIN links ON ancestor = links.child
), stuck AS (
    SELECT child FROM ancestors WHERE ancestor IN (SELECT child FROM ancestors WHERE child = ancestor)
), paths (table_id, steps) AS (
    SELECT table_id, 0 FROM listed WHERE table_id NOT IN (SELECT child FROM links)
    UNION SELECT child, steps + 1 FROM paths JOIN links ON table_id = parent WHERE child NOT IN (FROM stuck)
)
SELECT table_id, (SELECT count(*) FROM links WHERE child = table_id)::INT AS parent_count,
    max(steps) AS copy_level, max(steps) IS NULL AS blocked
FROM listed LEFT JOIN paths USING (table_id) GROUP BY table_id
"""
