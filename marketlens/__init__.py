"""Spark-native marketing analytics.

Turns nested web-shop event exports into staging models, a daily campaign
fact and a customer dimension, checks their quality, and answers channel,
attribution, lift, segmentation and lifetime-value questions with DataFrame
and MLlib jobs that keep row-level data on the cluster.
"""

from marketlens.session import configure_session, workspace_dir

__all__ = ["configure_session", "workspace_dir"]
