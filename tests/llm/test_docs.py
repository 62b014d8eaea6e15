"""Check that the APIs referenced in the README exist and that its example runs."""

import os
import re
from importlib import import_module
from importlib.resources import files

from pyspark.sql import functions as F
from pyspark.sql.functions import explode, octet_length

README = files("demandflow.llm").joinpath("README.md").read_text()


def test_documented_apis_exist():
    api_refs = re.findall(r"`(\w+)\.(\w+)`", README)
    assert len(api_refs) > 10
    assert all(
        hasattr(import_module(f"demandflow.llm.{module}"), name)
        for module, name in api_refs
    )


def test_example_records_and_sequences_have_equal_token_counts(
    spark, small_dir, tmp_path
):
    (example,) = re.findall(r"```python\n(.*?)```", README, re.DOTALL)
    paths = {
        "tokenizers": os.environ["TOKENIZER_DIR"],
        "corpus": small_dir,
        "training": tmp_path,
    }
    namespace = {}
    exec(re.sub(r'"/(\w+)', lambda match: f'"{paths[match[1]]}', example), namespace)
    sequences = spark.read.parquet(str(tmp_path / "sequences"))
    packed_token_count = (
        sequences.select(explode("lengths").alias("length"))
        .agg(F.sum("length"))
        .first()[0]
    )
    assert (
        namespace["shuffled"].agg(F.sum(octet_length("ids"))).first()[0]
        == 4 * packed_token_count
        > 0
    )
