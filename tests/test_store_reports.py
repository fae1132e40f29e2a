"""Reports over a loaded store."""

from trailscope import jobs


def test_daily_pulse_of_a_store_equals_that_of_the_feed(spark, data_dir, odd_dir):
    for folder in (data_dir, odd_dir):
        from_feed = jobs.daily_pulse(spark, folder).collect()
        from_store = jobs.daily_pulse_store(spark, folder).collect()
        assert from_feed and sorted(from_store) == sorted(from_feed)
