-- TLS fingerprint per event.
SELECT event_id, event_time,
  CASE WHEN tls_details IS NULL OR coalesce(len(json_keys(tls_details)), 0) = 0 THEN NULL
       ELSE coalesce(json_extract_string(tls_details, '$.tlsVersion'), 'unknown') || ':' ||
            coalesce(json_extract_string(tls_details, '$.cipherSuite'), 'unknown') END AS fingerprint
FROM trail
