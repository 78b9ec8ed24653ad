"""DataFrame -> DataFrame operators. They chain with ``df.transform`` and keep unknown columns."""
