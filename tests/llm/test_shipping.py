"""Check that task functions can be unpickled on executors without this package installed."""

import subprocess
import sys

from pyspark import cloudpickle

from cardmill.llm import (
    bpe,
    html_text,
    language,
    licenses,
    lm_scoring,
    near_dedup,
    partenum,
    token_counts,
    unigram,
)


def test_task_functions_unpickle_without_package_installed(tmp_path):
    task_callables = [
        bpe.BytePairCodec,
        html_text._extract_text_batches,
        language.LanguageFilters,
        licenses._TemplateMatcher,
        lm_scoring._train_shard,
        near_dedup._process_tile_batches,
        near_dedup._emit_tile_edges,
        near_dedup._emit_tile_edges_and_degrees,
        partenum._bucket_signatures,
        token_counts._encode_chunks,
        unigram._CommonWords,
    ]
    script = "import pickle, sys; sys.modules['cardmill'] = None; pickle.load(sys.stdin.buffer)"
    subprocess.run(
        [sys.executable, "-c", script],
        input=cloudpickle.dumps(task_callables),
        cwd=tmp_path,
        check=True,
    )
