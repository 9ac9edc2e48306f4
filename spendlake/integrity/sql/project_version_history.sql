WITH mentions AS (
    SELECT project_id, file_name, min([project_name, project_hierarchy]) AS named
    FROM staged_projects
    WHERE COLUMNS(*) IS NOT NULL
    GROUP BY ALL
), changes AS (
    SELECT *, named IS DISTINCT FROM lag(named) OVER (PARTITION BY project_id ORDER BY file_name)
        AS changed
    FROM mentions
), numbered AS (
    SELECT *, (sum(changed::INT) OVER (PARTITION BY project_id ORDER BY file_name))::INT AS version
    FROM changes
)
SELECT project_id, version, named[1] AS project_name, named[2] AS project_hierarchy,
       min(file_name) AS first_file, max(file_name) AS last_file,
       version = max(version) OVER (PARTITION BY project_id) AS is_current
FROM numbered
GROUP BY project_id, version, named
