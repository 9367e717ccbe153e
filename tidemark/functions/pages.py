"""A SQL table function that reads parameters from page addresses."""

from __future__ import annotations

from pyspark.sql import SparkSession
from pyspark.sql.functions import udtf

PAGE_PARAMETERS = "page_parameters"


def register_page_parameters(spark: SparkSession) -> None:
    """Make ``page_parameters(page, name, ...)`` callable from SQL, over tables and streams.

    It gives one row with a text column for each name in the call.  Parameters are
    the parts between ``&`` signs after the page's first ``?``, of the form
    ``name=value`` and taken as they stand; of equal names the first counts.  A
    parameter that the page lacks is null, as all are for a null page.
    """
    spark.udtf.register(PAGE_PARAMETERS, udtf(_page_parameters()))


def _page_parameters() -> type:
    # Made per call, so that the class travels with the query and Spark's Python
    # processes need not import this package to plan it.
    from pyspark.sql.functions import AnalyzeArgument, AnalyzeResult
    from pyspark.sql.types import StringType, StructType

    class PageParameters:
        @staticmethod
        def analyze(page: AnalyzeArgument, *names: AnalyzeArgument) -> AnalyzeResult:
            schema = StructType()
            for name in names:
                if not isinstance(name.value, str):
                    raise ValueError("page_parameters takes a page and the names of parameters, as constant texts")
                schema = schema.add(name.value, StringType())
            return AnalyzeResult(schema)

        def eval(self, page, *names):
            found = {}
            for part in (page or "").partition("?")[2].split("&"):
                name, is_set, value = part.partition("=")
                if is_set:
                    found.setdefault(name, value)
            yield tuple(found.get(name) for name in names)

    return PageParameters
