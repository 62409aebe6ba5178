SELECT b.* EXCLUDE (_rid), r.reject_reason
FROM bronze_numbered b JOIN reasoned r ON b._rid = r._rid
WHERE r.reject_reason IS NOT NULL
