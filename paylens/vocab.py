"""Vocabularies and thresholds shared by the parsers, reports and the model.

Every value here is a default; the operators take them as parameters so a
team can swap a vocabulary without touching code.
"""

from __future__ import annotations

# Cities the cleaner recognises, in priority order: when a line names two of
# them, the one earlier in this list wins.
CITIES = ("南京", "北京", "上海", "广州", "深圳", "杭州", "成都", "武汉", "西安", "苏州", "长沙", "重庆", "合肥")

# Cities the collector's quick guess looks for (the list above without 合肥),
# in the order the collector checks them.
GUESS_CITIES = ("北京", "上海", "广州", "深圳", "杭州", "成都", "武汉", "南京", "西安", "苏州", "长沙", "重庆")

# A line holding one of these words names a company, not a place.
COMPANY_WORDS = ("公司", "科技", "集团", "银行", "软件", "服务", "中心", "大学", "厂", "局")

# Skill keywords, in flag-column order.
SKILLS = ("Python", "SQL", "Excel", "Tableau", "PowerBI", "Spark", "Hadoop", "Machine Learning", "Java")

# Degree codes and their readable labels; any other code reads as OTHER_LABEL.
DEGREE_LABELS = {0: "学历不限", 1: "大专", 2: "本科", 3: "硕士", 4: "博士"}
OTHER_LABEL = "其他"
NO_SKILL_TAG = "无"
UNKNOWN_CITY = "未知"

# Labels a candidate picks from, mapped to degree codes.
PROFILE_DEGREES = {"大专": 1, "本科": 2, "硕士": 3, "博士": 4}

# Monthly midpoints must lie strictly inside this band (yuan).
BAND_LOW = 2000.0
BAND_HIGH = 50000.0

# Annual multipliers: the market overview counts 14 months, a prediction 13.
KPI_ANNUAL_MONTHS = 14
PREDICTION_ANNUAL_MONTHS = 13

# Fewest rows the salary model trains on.
MIN_TRAINING_ROWS = 10

# Headers of the readable export, in column order.
EXPORT_HEADERS = (
    ("title", "职位名称"),
    ("city_clean", "城市"),
    ("degree_label", "学历标签"),
    ("exp_years", "经验要求(年)"),
    ("min_salary", "薪资下限"),
    ("max_salary", "薪资上限"),
    ("avg_salary", "平均月薪"),
    ("skill_tags", "技能标签"),
    ("raw_text", "原始描述"),
)


def skill_column(skill: str) -> str:
    """Working column name of a skill flag: has_python, has_machine_learning."""
    return "has_" + skill.lower().replace(" ", "_")


def stored_skill_column(skill: str) -> str:
    """Column name of a skill flag in the stored clean table: has_Machine Learning."""
    return "has_" + skill
