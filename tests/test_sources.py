"""Feed readers: JSON pages give the same trail as the envelope table; small exports are spread."""

import json
import tempfile

from trailscope.operators.trail import build_trail
from trailscope.schemas import TRAIL_NAMES
from trailscope.sources.feed import read_pages, trail_events


def test_pages_round_trip(spark, data_dir):
    raw = trail_events(spark, data_dir)
    folder = tempfile.mkdtemp(prefix="trailscope-pages-")
    rows = raw.collect()
    pages = {}
    for r in rows:
        d = r.asDict()
        pages.setdefault((d.pop("page_id"), d.pop("delivered_at")), []).append(d)
    with open(f"{folder}/pages.json", "w") as out:
        for (pid, at), events in pages.items():
            for e in events:
                e["EventTime"] = e["EventTime"].isoformat() + "Z" if e["EventTime"] else None
                e["Resources"] = [x.asDict() for x in e["Resources"]] if e["Resources"] else None
            out.write(json.dumps({"page_id": pid, "delivered_at": at.isoformat() + "Z", "Events": events}) + "\n")
    a = build_trail(read_pages(spark, folder)).select(*TRAIL_NAMES).collect()
    b = build_trail(raw).select(*TRAIL_NAMES).collect()
    assert sorted(map(str, a)) == sorted(map(str, b))
