"""Test that the documentation stays in sync with the code."""

import re
from pathlib import Path

from coldfit import plans

ROOT = Path(__file__).parents[1]


def test_every_query_is_listed_with_its_summary():
    listed = dict(
        re.findall(
            r"^\| `(\w+)`(?: \*)? \| ([^|]+) \|$",
            (ROOT / "QUERIES.md").read_text(),
            re.MULTILINE,
        )
    )
    assert listed == {
        name: query.__doc__.splitlines()[0].replace("``", "`")
        for name, query in plans.catalog().items()
    }


def test_readme_operator_example_runs(spark, supplied_dir):
    example = re.search(
        r"```python\n(.*?)```", (ROOT / "README.md").read_text(), re.DOTALL
    ).group(1)
    namespace = {"spark": spark}
    exec(example.replace('"data/', f'"{supplied_dir}/'), namespace)
    assert (
        namespace["search"].mean_r2 > 0.5
        and namespace["cells"]["n"].sum() == namespace["scores"].count()
    )
