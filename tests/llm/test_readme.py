import re
from importlib.resources import files

from tests.llm.corpus import documents, random_text


def test_examples_run(spark, tmp_path):
    docs = documents(
        spark, [(i, random_text(i % 5, 50)) for i in range(6)], lang=["aa"] * 6
    )
    namespace = {"spark": spark, "docs": docs, "output": str(tmp_path / "tokens")}
    readme = files("sluiceway.llm").joinpath("README.md").read_text(encoding="utf-8")
    for example in re.findall(r"```python\n(.*?)```", readme, re.DOTALL):
        exec(example, namespace)
    lengths = [
        length
        for row in namespace["sequences"].collect()
        for length in row.piece_lengths
    ]
    assert len(lengths) == 5 and namespace["mask"].true_count == sum(lengths)
