SELECT * REPLACE (
    replace(parent_merchant, '_adjusted', '') AS parent_merchant, replace(merchant, '_adjusted', '') AS merchant
)
FROM report_options
