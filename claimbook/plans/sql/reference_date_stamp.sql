SELECT code_id, code_label,
  CASE WHEN code_id IN (1, 6, 7) THEN current_date ELSE reference_date END AS reference_date
FROM code_lists WHERE list_name = 'card'
