"""Build small raw envelope tables for tests.

All identities, keys, addresses and records here are made up for the tests.
"""

from __future__ import annotations

import datetime as dt
import json

from trailscope.schemas import ENVELOPE

T0 = dt.datetime(2026, 10, 5, 12, 0, 0)
DELIVERED = dt.datetime(2026, 10, 6, 1, 0, 0)


def record(**fields) -> str:
    base = {
        "eventVersion": "1.08", "eventTime": "2026-10-05T12:00:00Z", "awsRegion": "us-east-1",
        "sourceIPAddress": "192.168.0.1", "userAgent": "aws-cli/2.0", "requestID": "req-1",
        "eventType": "AwsApiCall", "managementEvent": True, "recipientAccountId": "111111111111",
        "userIdentity": {"type": "IAMUser", "principalId": "AIDATEST", "arn": "arn:aws:iam::111111111111:user/u1",
                         "accountId": "111111111111", "accessKeyId": "AKIATEST"},
        "requestParameters": {"bucketName": "b1"},
    }
    base.update(fields)
    return json.dumps(base, separators=(",", ":"))


def envelope(event_id="e1", name="ListBuckets", source="s3.amazonaws.com", rec=None, page=1,
             delivered=DELIVERED, read_only="true", resources=None, user="u1", key="AKIATEST",
             event_time=T0):
    return (event_id, name, source, event_time, user, key, read_only, resources,
            record() if rec is None else rec, page, delivered)


def raw_df(spark, rows):
    return spark.createDataFrame(rows, ENVELOPE)
