"""Storefront clickstream analytics on Spark.

Reads product view and purchase messages (from a message broker or stored
files), decodes them against declared schemas, keeps the successful ones,
converts money to euros, locates visitors through an IP range table and counts
activity per country and product category - in batch jobs and in Structured
Streaming jobs that share the same DataFrame functions.
"""
