"""Small synthetic CSV exports with one example each of most data quality issues."""

from __future__ import annotations

from pathlib import Path

from adtally.sources.csv_exports import ExportFiles

USERS = """\
UserID,Age,Gender,Location,Interests,SignupDate
1,25,Female,USA,"Sports, Gaming",2023-01-05
2,40,Male,UK,Travel,2023-02-10
2,41,Male,India,Finance,2023-02-11
3,33,Non-Binary,Germany,,2023-03-15
4,120,Male,USA,Health,2023-04-01
"""
CAMPAIGNS = """\
AdvertiserName,CampaignName,CampaignStartDate,CampaignEndDate,TargetingCriteria,AdSlotSize,Budget,RemainingBudget
Adv_A,Camp_1,2024-10-01,2024-12-31,"Age 18-35, Sports, USA",300x250,1000.00,100.00
Adv_A,Camp_2,2024-10-01,2024-12-31,"Age 25-50, Travel, France",728x90,1000.00,200.00
Adv_B,Camp_3,2024-10-01,2024-12-31,"Gaming, Agents, India, UK",160x600,0.00,0.00
Adv_C,Camp_4,2024-10-01,2024-12-31,"Age 30-40, Australia",300x250,500.00,500.00
"""
EVENTS = """\
ignored,header
e01,Adv_A,Camp_1,,,,,,,1,Mobile,USA,2024-11-12 10:00:00,2.00,1.00,False,,0.00,,
e02,Adv_A,Camp_1,,,,,,,1,Mobile,USA,2024-11-12 10:01:00,2.00,1.00,False,,0.00,,
e03,Adv_A,Camp_1,,,,,,,1,Mobile,USA,2024-11-12 10:02:00,2.00,1.00,1,,0.00,,
e04,Adv_A,Camp_1,,,,,,,1,Mobile,USA,2024-11-12 10:03:00,2.00,1.00,,,0.00,,
e05,Adv_A,Camp_1,,,,,,,1,Mobile,USA,2024-11-12 23:59:59,2.00,1.00,False,,0.00,,
e06,Adv_A,Camp_2,,,,,,,2,Desktop,UK,2024-11-12T03:01:37,2.00,1.00,True,2024-11-12T03:02:00,3.00,,
e07,Adv_A,Camp_2,,,,,,,2,Desktop,UK,2024-11-20 03:30:00,2.00,1.01,TRUE,junk,4.00,,
e08,Adv_B,Camp_3,,,,,,,3,Tablet,Germany,2024-11-30 00:00:00,2.00,2.00,False,,0.00,,
e09,Adv_B,Camp_3,,,,,,,3,Tablet,Germany,2024-11-30 00:00:01,2.00,2.00,True,2024-11-30 00:00:09,5.00,,
e10,Adv_A,Camp_1,,,,,,,3,Mobile,Germany,2024-11-30 00:00:01,2.00,0.50,False,,0.00,,
e11,Adv_X,Camp_X,,,,,,,1,Mobile,USA,2024-11-13 00:00:01,9.00,9.00,True,2024-11-13 00:00:05,1.00,,
e12,Adv_A,Camp_1,,,,,,,99,Mobile,USA,2024-11-14 09:00:00,2.00,1.00,False,,0.00,,
e13,Adv_A,Camp_1,,,,,,,guest,Mobile,USA,2024-11-14 09:00:00,2.00,1.00,False,,0.00,,
"""

# Incremental batch: an updated user, a new user, an existing campaign name, a duplicated new campaign name,
# an already loaded event, a late-arriving event and a duplicated new event.
LATER_USERS = """\
UserID,Age,Gender,Location,Interests,SignupDate
1,26,Female,Peru,"Sports, Chess",2023-01-05
5,50,Male,Peru,Chess,
"""
LATER_CAMPAIGNS = """\
AdvertiserName,CampaignName,CampaignStartDate,CampaignEndDate,TargetingCriteria,AdSlotSize,Budget,RemainingBudget
Adv_A,Camp_1,,,,,5.00,5.00
Adv_D,Camp_5,,,"Chess, USA",,5.00,5.00
Adv_D,Camp_5,,,USA,,6.00,6.00
"""
LATER_EVENTS = """\
ignored,header
e01,Adv_A,Camp_1,,,,,,,1,Mobile,USA,2024-11-12 10:00:00,2.00,1.00,True,,0.00,,
e20,Adv_A,Camp_2,,,,,,,2,Desktop,UK,2024-11-20 01:00:00,2.00,1.00,False,,0.00,,
e21,Adv_D,Camp_5,,,,,,,5,Mobile,Peru,2024-12-02 08:00:00,2.00,0.25,False,,0.00,,
e21,Adv_D,Camp_5,,,,,,,5,Mobile,Peru,2024-12-02 08:00:00,2.00,0.25,True,,0.00,,
"""


def write_initial_exports(base_dir: Path) -> ExportFiles:
    return _write_exports(base_dir / "first", EVENTS, USERS, CAMPAIGNS)


def write_later_exports(base_dir: Path) -> ExportFiles:
    return _write_exports(
        base_dir / "later", LATER_EVENTS, LATER_USERS, LATER_CAMPAIGNS
    )


def _write_exports(output_dir: Path, *contents: str) -> ExportFiles:
    output_dir.mkdir(exist_ok=True)
    paths = [output_dir / f"{name}.csv" for name in ("events", "users", "campaigns")]
    for path, content in zip(paths, contents):
        path.write_text(content, encoding="utf-8")
    return ExportFiles(*map(str, paths))
