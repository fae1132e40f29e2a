-- Calls per operation and first tag.
SELECT event_name, event_source,
  json_extract_string(request_parameters, '$.tagSpecificationSet.items[0].tags[0].key') AS spec_key,
  json_extract_string(request_parameters, '$.tagSpecificationSet.items[0].tags[0].value') AS spec_value,
  json_extract_string(request_parameters, '$.tags[0].key') AS tag_key,
  json_extract_string(request_parameters, '$.tags[0].value') AS tag_value,
  count(*) AS events
FROM trail WHERE event_name IS NOT NULL
  AND (json_extract_string(request_parameters, '$.tagSpecificationSet') IS NOT NULL
       OR json_extract_string(request_parameters, '$.tags') IS NOT NULL)
GROUP BY ALL
ORDER BY events DESC, event_name NULLS FIRST, event_source NULLS FIRST, spec_key NULLS FIRST,
         spec_value NULLS FIRST, tag_key NULLS FIRST, tag_value NULLS FIRST
LIMIT 15
