import random

import numpy as np
import pytest

from quarry.llm.token_counts import count_tokens


def expected(tokens, separator):
    ends = [i for i, t in enumerate(tokens) if t == separator]
    if len(tokens) and (not ends or ends[-1] != len(tokens) - 1):
        ends.append(len(tokens))
    starts = [0, *(e + 1 for e in ends[:-1])] if ends else []
    return [(n, s, e - s) for n, (s, e) in enumerate(zip(starts, ends))]


@pytest.mark.parametrize("dtype", ["<u2", "<i4"])
def test_files_match_a_plain_scan(spark, tmp_path, dtype):
    r = random.Random(7)
    files = [[r.choice([9, 1, 2, 3, 4, 2304]) for _ in range(n)] for n in (0, 1, 7, 8, 9, 40, 200)] + [[9] * 20, [1] * 33, [9], [1] * 8 + [9]]
    for i, tokens in enumerate(files):
        (tmp_path / f"part-{i:02}.bin").write_bytes(np.array(tokens, dtype=dtype).tobytes() + b"\x09" * (i % 2))
    for block in (1, 8, 1 << 20):
        rows = count_tokens(spark, str(tmp_path), 9, dtype, block).collect()
        found = {i: [] for i in range(len(files))}
        for x in rows:
            found[int(x.file[-6:-4])].append((x.document, x.start, x.n_tokens))
        assert {i: sorted(v) for i, v in found.items()} == {i: expected(t, 9) for i, t in enumerate(files)}
