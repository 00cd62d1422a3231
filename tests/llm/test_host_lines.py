"""Boilerplate lines of small and large hosts, on made-up texts."""

import random

from groundtrack.llm import quality


def prose(seed: int, n: int) -> str:
    draw = random.Random(seed)
    return " ".join("".join(draw.choices("abcdefgh", k=draw.randint(2, 7))) for _ in range(n))


def test_equal_shares_get_equal_verdicts_on_hosts_of_any_size(spark):
    """A tenth of each host's documents are little more than the host's notice."""
    rows = []
    for host in (80, 800):
        for i in range(host):
            text = prose(host, 60) + "\n" + prose(host + i, 15) if i % 10 == 0 else prose(host + i, 70)
            rows.append((host * 1000 + i, text, f"host{host}"))
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    dropped = {r.doc_id for r in quality.judge(docs).where("not kept").collect()}
    assert dropped == {host * 1000 + i for host in (80, 800) for i in range(0, host, 10)}
