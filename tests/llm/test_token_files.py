import os
import struct
import zlib

import numpy as np
from tokenizers import Tokenizer

from marquee.llm import packing, token_files

SCHEMA = "doc_id long, text string, n_tokens int"
ROWS = [(5, "One more text, with words.", 1), (None, "no id", 1), (2, None, 1), (9, "", 1), (3, "längere Wörter 漢字 " * 700, 1),
        (5, "another text of the same id", 1), (5, "another text of the same id", 1), (-4, " \n\t", 1)]


def written(spark, rows, folder, **sizes):
    docs = spark.createDataFrame(rows, SCHEMA)
    return token_files.write_tokens(docs, str(folder), packing.default_tokenizer(), 1, **sizes)


def test_documents_survive_the_round_trip(spark, tmp_path):
    tokenizer = Tokenizer.from_file(packing.default_tokenizer())
    manifest = written(spark, ROWS, tmp_path, sequence_tokens=16, batch_sequences=4, file_tokens=300)
    got = sorted((tuple(r) for r in token_files.read_documents(manifest).collect()), key=lambda r: r[1])
    want, start = {}, 0
    for doc_id, text, _ in ROWS:
        ids = tokenizer.encode(text or "", add_special_tokens=False).ids + [1]
        want.setdefault(doc_id, []).append((len(ids), zlib.crc32(struct.pack(f"<{len(ids)}I", *ids))))
    assert [r[0] for r in got] == sorted([r[0] for r in ROWS], key=lambda i: (i is not None, i or 0))
    for doc_id, first, n, crc in got:
        assert first == start
        want[doc_id].remove((n, crc))
        start += n


def test_sequences_have_equal_length_and_are_not_copied(spark, tmp_path):
    manifest = written(spark, ROWS, tmp_path, sequence_tokens=16, batch_sequences=4).orderBy("first_token").collect()
    assert sorted(r["path"] for r in manifest) == sorted(str(tmp_path / f) for f in os.listdir(tmp_path))
    for row in manifest:
        file = token_files.SequenceFile(row["path"])
        ids = np.concatenate([ids for _, _, ids in file.pieces()])
        assert len(ids) == row["n_tokens"] and len(file) == -(-len(ids) // 16)
        for i in (0, len(file) // 2, len(file) - 1):
            tokens, mask = file.sequence(i)
            assert len(tokens) == len(mask) == 16 and tokens.dtype == np.uint16
            assert not tokens.flags.owndata and not tokens.flags.writeable  # a view of the mapped file
            assert tokens[:mask.true_count].tolist() == ids[16 * i:16 * i + 16].tolist()


def test_empty_table_has_no_files(spark, tmp_path):
    manifest = written(spark, [], tmp_path)
    assert manifest.count() == 0 and token_files.read_documents(manifest).count() == 0
