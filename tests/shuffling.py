"""Measuring what a plan shuffles."""


def collect_shuffle_metrics(result):
    """Run ``result``, and give the column names and the number of rows of each of its shuffles."""

    def below(node):
        if node.nodeName() == "Exchange":
            yield list(node.schema().fieldNames()), node.metrics().apply(
                "shuffleRecordsWritten"
            ).value()
        if node.nodeName() == "AdaptiveSparkPlan":
            yield from below(node.executedPlan())
        if node.nodeName().endswith("QueryStage"):
            yield from below(node.plan())
        for index in range(node.children().size()):
            yield from below(node.children().apply(index))

    result.collect()
    return list(below(result._jdf.queryExecution().executedPlan()))
