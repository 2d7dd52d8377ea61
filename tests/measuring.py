"""Collect shuffle metrics from an executed query plan."""


def sum_shuffle_metric(df, column, metric):
    """Execute `df` and sum `metric` over the shuffle exchanges whose schema contains `column`."""
    df.collect()
    total = 0
    nodes = [df._jdf.queryExecution().executedPlan().executedPlan()]
    for node in nodes:
        if node.nodeName() == "Exchange" and column in list(node.schema().fieldNames()):
            total += node.metrics().apply(metric).value()
        children = node.children()
        nodes += (
            [node.plan()]
            if node.nodeName().endswith("QueryStage")
            else map(children.apply, range(children.size()))
        )
    return total
