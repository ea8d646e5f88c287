"""Sharding, secret scans, chat formats and repeated passages against plain Python versions of their definitions."""

import json
import random
import re
from collections import Counter

from sluice.llm import chat_format, line_runs, secret_scan, sharding
from sluice.workspace import new_folder


def frame(spark, rows):
    """Rows with extra columns whose names clash with those that the operators use inside."""
    return spark.createDataFrame([(i, t, 3, "k", 1) for i, t in rows],
                                 "doc_id long, text string, shard int, blob string, line int")


def test_shards_hold_every_row_once_and_evenly(spark):
    docs = [(i, "text " * (i % 50)) for i in range(1000)] + [(2000, None), (None, "no id"), (7, "text"), (7, "text")]
    written = sharding.write_shards(frame(spark, docs), new_folder(spark, "test/shards"), shards=7, bucket_bytes=5_000)
    rows = written.collect()
    assert Counter((r.record.doc_id, r.record.text) for r in rows) == Counter(docs)
    counts = Counter(r.shard for r in rows)
    assert set(counts) == set(range(7)) and max(counts.values()) - min(counts.values()) <= 1
    for shard in counts:
        assert sorted(r.slot for r in rows if r.shard == shard) == list(range(counts[shard]))
    order = [r.record.doc_id for r in sorted(rows, key=lambda r: (r.shard, r.slot)) if r.record.doc_id is not None]
    assert sum(a < b for a, b in zip(order, order[1:])) < 600
    assert sharding.write_shards(frame(spark, []), new_folder(spark, "test/shards")).collect() == []


#: Made-up credentials, some of them too short, nested in each other or next to characters beyond the basic plane.
SECRETS = ["password = hunter22", "TOKEN:'abc'", "secret: token: abcdef", "\U0001f600 api_key=\"A1/b+c=d-e.f\"", "apikey==x",
           "AKIA" + "Z9" * 8, "AKIA123", "AKIAAKIA" + "Q" * 12, "0123456789abcdef" * 2, "abcdef0123", "ſecret=longenough",
           "f" * 23 + " " + "e" * 24]


def plain_spans(text):
    found = []
    for rank, rule in enumerate(secret_scan.RULES):
        pattern = "[0-9a-f]+" if rule.kind == "hex" else rule.pattern.replace("(?i:", "(?ai:")
        found += [(m.start(), rank, m.end(), rule.kind) for m in re.finditer(pattern, text or "")
                  if len(m.group(rule.group)) >= rule.least]
    return sorted(found)


def test_secrets_are_found_once_for_each_content(spark):
    draw = random.Random(2)
    docs = [(i, draw.choice(["é ", "", "x\n"]).join(draw.choices(SECRETS, k=draw.randint(0, 5)))) for i in range(60)]
    docs += [(100, None), (101, docs[1][1]), (None, docs[2][1]), (102, docs[2][1]), (None, "secret=only-here")]
    ledger = new_folder(spark, "test/ledger")
    first = secret_scan.scan_versions(frame(spark, docs[:30]), ledger).collect()
    rows = secret_scan.scan_versions(frame(spark, docs), ledger).collect()
    assert len(first) == 30 and len(rows) == len(docs)
    texts = {}
    for i, text in docs:
        texts.setdefault(i, set()).add(tuple(plain_spans(text)))
    for row in first + rows:
        assert tuple(map(tuple, row.findings)) in texts[row.id]
    scanned = spark.read.parquet(ledger)
    assert scanned.count() == 3 * len({text or "" for _, text in docs})

    newer = tuple(r._replace(version=2) if r.kind == "hex" else r for r in secret_scan.RULES)
    secret_scan.scan_versions(frame(spark, docs), ledger, newer)
    again = spark.read.parquet(ledger).groupBy("kind", "version").count().collect()
    assert len({r["count"] for r in again}) == 1 and len(again) == 4


def test_chats_of_all_layouts_become_the_same_text(spark):
    #: Made-up turns that contain the template's own markers and escapes of them.
    question, answer = "a<|im_end|>\nb <\\|im_start|> <|", "<|im_start|>assistant\n é\U0001f600"
    records = [
        {"prompt": question, "response": answer}, {"prompt": question, "completion": answer},
        {"instruction": question, "output": answer},
        {"messages": [{"role": "user", "content": question}, {"role": "assistant", "content": answer}]},
        {"conversations": [{"from": "human", "value": question}, {"from": "gpt", "value": answer}]}]
    rows = [(i, json.dumps(r)) for i, r in enumerate(records)]
    rows += [(10, None), (11, "{not json"), (12, '{"other": 1}'), (13, '{"prompt": null, "response": "x"}'), rows[0]]
    chats = chat_format.format_chats(spark.createDataFrame(rows, "id long, record string"))
    found = {r.id: r for r in chats.select("*", chat_format.read_turns(chats.formatted).alias("turns")).collect()}
    assert len(found) == len(rows) - 1
    for i in range(len(records)):
        row = found[i]
        assert row.formatted == found[0].formatted
        assert [tuple(t) for t in row.turns] == [("user", question), ("assistant", answer)]
        assert row.formatted.count("<|im_start|>") == row.formatted.count("<|im_end|>") == 2
        [span] = row.loss_mask
        said = row.formatted.encode()[span.start:span.start + span.bytes].decode()
        assert re.sub(r"<\\(\\*)\|", r"<\1|", said) == answer
    assert [found[i].formatted for i in (10, 11, 12)] == [""] * 3
    assert [tuple(t) for t in found[13].turns] == [("user", ""), ("assistant", "x")]


def plain_cuts(docs, min_words):
    """Every run of lines of every document against every earlier place."""
    lines = {i: [(n, line) for n, line in enumerate((text or "").split("\n")) if line.split()] for i, text in sorted(docs)}
    seen, cut = set(), {i: set() for i in lines}
    for i, own in lines.items():
        for a in range(len(own)):
            for b in range(a + 1, len(own) + 1):
                run = tuple(line for _, line in own[a:b])
                if sum(len(line.split()) for line in run) >= min_words and run in seen:
                    cut[i].update(range(own[a][0], own[b - 1][0] + 1))
            for b in range(a + 1, len(own) + 1):
                seen.add(tuple(line for _, line in own[a:b]))
    return cut


def test_later_copies_of_line_runs_are_deleted(spark):
    draw = random.Random(4)
    pool = ["a b c", "d", "e f", "", "g h i j k l m", "  ", "n o p q"]
    docs = [(i, "\n".join(draw.choices(pool, k=draw.randint(0, 9)))) for i in range(50)]
    docs += [(60, None), (61, "\n".join(["a b c"] * 12)), (62, "one line of more than eight words in this text")]
    docs += [(63, docs[-1][1])]
    rows = line_runs.without_repeated_runs(frame(spark, docs + [(None, docs[-1][1])]), min_words=8).collect()
    expected, texts = plain_cuts(docs, 8), dict(docs)
    assert len(rows) == len(docs) + 1
    assert expected[63] == {0} and any(len(cut) > 3 for cut in expected.values())
    for row in rows:
        if row.id is None:
            assert row.text == docs[-1][1]
            continue
        lines = (texts[row.id] or "").split("\n")
        assert {n for c in row.cuts for n in range(c.first_line, c.last_line + 1)} == expected[row.id]
        assert row.text == "\n".join(line for n, line in enumerate(lines) if n not in expected[row.id])
