-- The trail over the raw feed table trail_events, in DuckDB SQL: each row
-- classified, processed rows flattened, one row per (event_id, event_time),
-- the earliest delivery winning, then the smallest page, then the most complete
-- copy, then the smallest digest of the envelope text.
SELECT * EXCLUDE (_rank) FROM (
  SELECT *, row_number() OVER (
      PARTITION BY event_id, event_time
      ORDER BY delivered_at, page_id, _copy_nulls, _copy_hash) AS _rank
  FROM (
    SELECT
      EventId AS event_id,
      _event_time AS event_time,
      CAST(_event_time AS DATE) AS event_date,
      CAST(epoch(EventTime) AS BIGINT) AS event_time_epoch,
      EventName AS event_name,
      EventSource AS event_source,
      json_extract_string(_j, '$.awsRegion') AS region,
      json_extract_string(_j, '$.userAgent') AS user_agent,
      json_extract_string(_j, '$.errorCode') AS error_code,
      json_extract_string(_j, '$.errorMessage') AS error_message,
      json_extract_string(_j, '$.eventType') AS event_type,
      json_extract_string(_j, '$.eventCategory') AS event_category,
      Username AS user_name,
      AccessKeyId AS access_key_id,
      json_extract_string(_j, '$.userIdentity.type') AS identity_type,
      json_extract_string(_j, '$.userIdentity.principalId') AS principal_id,
      json_extract_string(_j, '$.userIdentity.arn') AS identity_arn,
      json_extract_string(_j, '$.userIdentity.accountId') AS identity_account,
      json_extract_string(_j, '$.userIdentity.invokedBy') AS invoked_by,
      json_extract_string(_j, '$.userIdentity.sessionContext.sessionIssuer.userName') AS issuer_name,
      json_extract_string(_j, '$.userIdentity.sessionContext.sessionIssuer.arn') AS issuer_arn,
      json_extract_string(_j, '$.userIdentity.sessionContext.sessionIssuer.type') AS issuer_type,
      json_extract_string(_j, '$.userIdentity.sessionContext.sessionIssuer.principalId') AS issuer_principal_id,
      json_extract_string(_j, '$.userIdentity.sessionContext.sessionIssuer.accountId') AS issuer_account,
      json_extract_string(_j, '$.requestID') AS request_id,
      json_extract_string(_j, '$.sharedEventID') AS shared_event_id,
      json_extract_string(_j, '$.recipientAccountId') AS recipient_account_id,
      json_extract_string(_j, '$.sourceIPAddress') AS source_ip,
      json_extract_string(_j, '$.vpcEndpointId') AS vpc_endpoint_id,
      json_extract_string(_j, '$.eventVersion') AS event_version,
      coalesce(ReadOnly IN ('true', 'True', 'TRUE'), false) AS read_only,
      coalesce(json_type(_j, '$.managementEvent') = 'BOOLEAN'
               AND json_extract_string(_j, '$.managementEvent') = 'true', false) AS management_event,
      coalesce(json_type(_j, '$.userIdentity.sessionContext.attributes.mfaAuthenticated') = 'VARCHAR'
               AND json_extract_string(_j, '$.userIdentity.sessionContext.attributes.mfaAuthenticated') = 'true',
               false) AS mfa_authenticated,
      coalesce(json_type(_j, '$.requestParameters.includeAllInstances') = 'BOOLEAN'
               AND json_extract_string(_j, '$.requestParameters.includeAllInstances') = 'true',
               false) AS include_all_instances,
      CASE WHEN regexp_matches(json_extract_string(_j, '$.userIdentity.sessionContext.attributes.creationDate'),
                               '^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d+)?(Z|[+-]\d{2}:\d{2})?$')
           THEN try_cast(json_extract_string(_j, '$.userIdentity.sessionContext.attributes.creationDate')
                         AS TIMESTAMPTZ) AT TIME ZONE 'UTC' END AS session_creation_date,
      coalesce(CASE json_type(_j, '$.requestParameters') WHEN 'NULL' THEN NULL
                    WHEN 'VARCHAR' THEN json_extract_string(_j, '$.requestParameters')
                    ELSE CAST(json_extract(_j, '$.requestParameters') AS VARCHAR) END, '{}') AS request_parameters,
      CASE json_type(_j, '$.responseElements') WHEN 'NULL' THEN NULL
           WHEN 'VARCHAR' THEN json_extract_string(_j, '$.responseElements')
           ELSE CAST(json_extract(_j, '$.responseElements') AS VARCHAR) END AS response_elements,
      CASE json_type(_j, '$.additionalEventData') WHEN 'NULL' THEN NULL
           WHEN 'VARCHAR' THEN json_extract_string(_j, '$.additionalEventData')
           ELSE CAST(json_extract(_j, '$.additionalEventData') AS VARCHAR) END AS additional_event_data,
      CASE json_type(_j, '$.serviceEventDetails') WHEN 'NULL' THEN NULL
           WHEN 'VARCHAR' THEN json_extract_string(_j, '$.serviceEventDetails')
           ELSE CAST(json_extract(_j, '$.serviceEventDetails') AS VARCHAR) END AS service_event_details,
      CASE json_type(_j, '$.tlsDetails') WHEN 'NULL' THEN NULL
           WHEN 'VARCHAR' THEN json_extract_string(_j, '$.tlsDetails')
           ELSE CAST(json_extract(_j, '$.tlsDetails') AS VARCHAR) END AS tls_details,
      delivered_at,
      page_id,
      (CAST(EventName IS NULL AS INT) + CAST(EventSource IS NULL AS INT) + CAST(Username IS NULL AS INT)
       + CAST(AccessKeyId IS NULL AS INT) + CAST(ReadOnly IS NULL AS INT) + CAST(EventRecord IS NULL AS INT)
       + CAST(EventTime IS NULL AS INT)) AS _copy_nulls,
      md5(concat_ws(chr(31), coalesce(EventName, ''), coalesce(EventSource, ''), coalesce(Username, ''),
                    coalesce(AccessKeyId, ''), coalesce(ReadOnly, ''), coalesce(EventRecord, ''),
                    coalesce(CAST(CAST(epoch(EventTime) AS BIGINT) AS VARCHAR), ''))) AS _copy_hash,
      Resources AS _envelope_resources,
      CAST(json_extract(_j, '$.resources') AS VARCHAR) AS _record_resources
    FROM (
      SELECT *,
        CASE WHEN regexp_matches(_et_text, '^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d+)?(Z|[+-]\d{2}:\d{2})?$')
             THEN date_trunc('second', try_cast(_et_text AS TIMESTAMPTZ) AT TIME ZONE 'UTC') END AS _event_time
      FROM (
        SELECT *, json_extract_string(_j, '$.eventTime') AS _et_text
        FROM (
          SELECT *,
            CASE WHEN EventRecord IS NOT NULL AND EventRecord <> ''
                      AND ltrim(EventRecord) LIKE '{%' AND json_valid(EventRecord)
                 THEN CAST(EventRecord AS JSON) END AS _j
          FROM trail_events
        )
      )
    )
    WHERE NOT (EventRecord IS NOT NULL AND EventRecord <> '' AND _j IS NULL)
      AND NOT (coalesce(_et_text, '') <> '' AND _event_time IS NULL)
      AND coalesce(EventId, '') <> ''
      AND coalesce(_et_text, '') <> ''
      AND coalesce(EventSource, '') <> ''
  )
) WHERE _rank = 1
