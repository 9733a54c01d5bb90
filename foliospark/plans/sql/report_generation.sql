SELECT question_id, mart, status,
       if(status = 'ok',
          mart || '_' || coalesce(entity_id::VARCHAR, 'executive') || '_report.html', NULL)
           AS file_name,
       CASE WHEN status <> 'ok' THEN NULL WHEN mart = 'executive' THEN 'Executive Report'
            ELSE upper(mart[1]) || mart[2:] || ' Report - ' || coalesce(entity_name, 'None')
            END AS title,
       if(status = 'ok', coalesce(executive_summary, ''), NULL) AS summary,
       status = 'ok' AND question_id = max(question_id) OVER (PARTITION BY mart, status, entity_id)
           AS kept
FROM report_entity_resolution LEFT JOIN report_narratives USING (question_id)
