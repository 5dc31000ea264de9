-- Every schedule row as written, its typed values, and why it is unusable on its own.
WITH given AS (
    SELECT nullif(COLUMNS(*), '') FROM fiscal_schedule
), typed AS (
    SELECT *,
           CASE WHEN regexp_full_match(COLUMNS('(.*_date)'),
                                       ' *([0-9]{1,2}/[0-9]{1,2}/[0-9]{4}|[0-9]{4}-[0-9]{2}-[0-9]{2}) *')
                 AND NOT contains(COLUMNS('(.*_date)'), '0000')
                THEN try_strptime(trim(COLUMNS('(.*_date)'), ' '), ['%m/%d/%Y', '%Y-%m-%d'])::DATE END AS 'typed_\1',
           CASE WHEN regexp_full_match(COLUMNS('(.*days)'), ' *[0-9]{1,4} *')
                THEN TRY_CAST(COLUMNS('(.*days)') AS INTEGER) END AS 'typed_\1'
    FROM given
)
SELECT *,
       CASE WHEN parent_merchant || label || begin_date || end_date || series || days
                 || report_start_date || report_end_date || report_days IS NULL THEN 'missing_field'
            WHEN NOT regexp_full_match(label, '[1-4]Q[0-9]{4}') THEN 'bad_label'
            WHEN typed_begin_date IS NULL OR typed_end_date IS NULL
                 OR typed_report_start_date IS NULL OR typed_report_end_date IS NULL THEN 'bad_date'
            WHEN typed_days IS NULL OR typed_report_days IS NULL THEN 'bad_days'
            WHEN typed_begin_date > typed_end_date THEN 'reversed' END AS reason
FROM typed
