WITH stages(stage, first_status, stored) AS (
    SELECT 'extract', 'done', count(*) FROM {{extract_region}}
    UNION ALL SELECT 'sectors', 'done', count(*) FROM {{sector_counts}}
    UNION ALL SELECT 'prepare', 'done', count(*) FROM {{prepare_companies}}
    UNION ALL SELECT 'score', 'failed', count(*) FROM {{qualified_leads}}
    UNION ALL SELECT 'validate', 'not_run', count(*) FROM {{validation_report}}
)
SELECT 1 AS attempt, stage, first_status AS status,
       IF(first_status = 'done', stored, NULL) AS row_count
FROM stages
UNION ALL
SELECT 2, stage, IF(first_status = 'done', 'skipped', 'done'), stored FROM stages
