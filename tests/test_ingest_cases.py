"""Ingestion of landed responses and master documents on hand-made bodies."""

from __future__ import annotations

import datetime as dt
import json

from snapdelta.sources import masters

T0 = dt.datetime(2026, 9, 19, 1, 0)


def resp(spark, rows):
    return spark.createDataFrame(rows, "response_id bigint, channel string, view_date string, run_id bigint, "
                                       "fetched_at timestamp, body string")


def body(*items):
    return json.dumps({"items": list(items)})


def item(vid, views=None, stats=True):
    if not stats:
        return {"id": vid}
    s = {} if views is None else {"viewCount": views, "likeCount": "2", "commentCount": "1"}
    return {"id": vid, "statistics": s}


def docs(spark, bodies):
    rows = [(i, "lan", T0, b) for i, b in enumerate(bodies)]
    return spark.createDataFrame(rows, "doc_id bigint, channel string, fetched_at timestamp, body string")


def test_invalid_master_documents_are_rejected_whole(spark):
    video = {"videoId": "v1", "title": "t", "publishedAt": "2026-01-01T00:00:00Z", "durationSec": 30,
             "isShort": True, "thumbnail": "x", "tags": ["a"], "available": True, "extra": 1}
    df = docs(spark, ["<html>error</html>", json.dumps({"updated_at": "x", "videos": []}),
                      json.dumps({"updated_at": "x"}), "[]",
                      json.dumps({"updated_at": "2026-01-02T00:00:00+00:00", "videos": [video, {"videoId": "v2"}]})])
    reasons = sorted(r.reason for r in masters.invalid_documents(df).collect())
    assert reasons == ["empty_videos", "no_videos_array", "not_json_object", "not_json_object"]
    recs = masters.load_master_documents(df).orderBy("pos").collect()
    assert [(r.doc_id, r.pos, r.video_id, r.duration_sec, r.tags) for r in recs] == [
        (4, 0, "v1", 30, ["a"]), (4, 1, "v2", None, None)]
    assert recs[0].updated_at == dt.datetime(2026, 1, 2)
