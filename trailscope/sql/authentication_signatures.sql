-- Four authentication signatures.
WITH t AS (SELECT *, CASE WHEN principal_id IS NULL AND identity_arn IS NULL AND access_key_id IS NULL THEN concat_ws(chr(31), '-', coalesce(identity_type, chr(1)), coalesce(invoked_by, chr(1))) ELSE concat_ws(chr(31), '+', coalesce(principal_id, chr(1)), coalesce(identity_arn, chr(1)), coalesce(access_key_id, chr(1))) END AS ident FROM trail WHERE event_name IS NOT NULL),
s AS (
  SELECT 'service_auto_auth' AS signature, ident FROM t WHERE identity_type = 'AssumedRole' AND invoked_by IS NOT NULL
  UNION ALL SELECT 'human_with_mfa', ident FROM t WHERE identity_type = 'IAMUser' AND mfa_authenticated
  UNION ALL SELECT 'app_via_role', ident FROM t WHERE identity_type = 'AssumedRole' AND issuer_arn IS NOT NULL AND invoked_by IS NULL
  UNION ALL SELECT 'cross_account', ident FROM t WHERE (identity_account IS NOT NULL AND recipient_account_id IS NOT NULL AND identity_account <> recipient_account_id)),
names AS (SELECT * FROM (VALUES ('service_auto_auth'), ('human_with_mfa'), ('app_via_role'), ('cross_account')) v(signature))
SELECT n.signature, count(s.ident) AS events, count(DISTINCT s.ident) AS identities
FROM names n LEFT JOIN s USING (signature) GROUP BY n.signature
