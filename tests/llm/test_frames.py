from foliospark.llm.frames import broadcast_with_code


def test_broadcast_supports_non_importable_class(spark):
    class Local:
        factor = 3

    broadcast = broadcast_with_code(spark, Local())
    tripled = spark.sparkContext.parallelize([1, 2], 1).map(
        lambda x: x * broadcast.value.factor
    )
    assert tripled.collect() == [3, 6]
