"""Declared layouts of the raw line tables and of every typed detail table.

A detail table is described once as a :class:`LogSpec`: which line table and
log it comes from, and for each stored column its type rule and the JSON
key(s) it is read from.  The ingest operator turns any spec into a Spark
projection, so the 26 detail loads share one code path.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import types as T

# ---------------------------------------------------------------------------
# Raw line tables as they land.
# ---------------------------------------------------------------------------

_S = T.StringType()

RAW_SCHEMAS: dict[str, T.StructType] = {
    "member_dims": T.StructType([T.StructField("log", _S), T.StructField("line", _S)]),
    "quiz_dims": T.StructType([T.StructField("log", _S), T.StructField("line", _S)]),
    "course_catalog": T.StructType([T.StructField("line", _S)]),
    "member_logs": T.StructType(
        [T.StructField("log", _S), T.StructField("landed", _S), T.StructField("line", _S)]
    ),
    "answer_log": T.StructType([T.StructField("landed", _S), T.StructField("line", _S)]),
    "cart_log": T.StructType([T.StructField("landed", _S), T.StructField("line", _S)]),
    "course_pay_log": T.StructType([T.StructField("landed", _S), T.StructField("line", _S)]),
    "order_log": T.StructType([T.StructField("landed", _S), T.StructField("line", _S)]),
    "course_links": T.StructType([T.StructField("line", _S)]),
    "member_zipper": T.StructType(
        [
            T.StructField("uid", T.LongType()),
            T.StructField("paymoney", _S),
            T.StructField("vip_level", _S),
            T.StructField("start_time", _S),
            T.StructField("end_time", _S),
            T.StructField("dn", _S),
        ]
    ),
}

LINE_TABLES = [
    "member_dims",
    "quiz_dims",
    "course_catalog",
    "member_logs",
    "answer_log",
    "cart_log",
    "course_pay_log",
]

# ---------------------------------------------------------------------------
# Column rules.
# ---------------------------------------------------------------------------

STRING = "string"  # JSON text as is; missing or null gives NULL
LONG = "long"  # integer text; missing, null or empty gives 0; other text NULL
LONG_OR_NULL = "long_or_null"  # as LONG, but missing, null or empty gives NULL
MONEY = "money"  # decimal(10,4); missing, empty or other text gives NULL
SCORE = "score"  # decimal(4,1) rounded half-up; missing or other text gives NULL
SCORE_OR_ZERO = "score_or_zero"  # as SCORE, but missing or empty gives 0.0
TIMESTAMP = "timestamp"  # 'yyyy-MM-dd HH:mm:ss' as timestamp_ntz
MASK_NAME = "mask_name"
MASK_PHONE = "mask_phone"
MASK_PASSWORD = "mask_password"
REG_SOURCE_NAME = "reg_source_name"  # derived from the regsource key

SPARK_TYPES = {
    STRING: T.StringType(),
    LONG: T.LongType(),
    LONG_OR_NULL: T.LongType(),
    MONEY: T.DecimalType(10, 4),
    SCORE: T.DecimalType(4, 1),
    SCORE_OR_ZERO: T.DecimalType(4, 1),
    TIMESTAMP: T.TimestampNTZType(),
    MASK_NAME: T.StringType(),
    MASK_PHONE: T.StringType(),
    MASK_PASSWORD: T.StringType(),
    REG_SOURCE_NAME: T.StringType(),
}


@dataclass(frozen=True)
class Col:
    name: str
    rule: str = STRING
    keys: tuple[str, ...] = ()

    @property
    def json_keys(self) -> tuple[str, ...]:
        return self.keys or (self.name,)


@dataclass(frozen=True)
class LogSpec:
    """One detail table: its source and stored columns in order."""

    table: str  # detail table name
    source: str  # raw line table
    log: str | None  # value of the ``log`` column, when the source mixes logs
    columns: tuple[Col, ...]
    replace_whole: bool = False  # dimension tables without dt are overwritten whole
    extra_keys: tuple[str, ...] = field(default=())

    @property
    def partition_by(self) -> tuple[str, ...]:
        names = [c.name for c in self.columns]
        return ("dt", "dn") if "dt" in names else ("dn",)

    @property
    def lands(self) -> bool:
        """True for facts, whose lines carry the day on which they landed."""
        return "landed" in RAW_SCHEMAS[self.source].fieldNames()

    @property
    def stored_by(self) -> tuple[str, ...]:
        """Folders of the stored table.

        Facts keep each landing day's rows of a partition apart, so that a
        landing day is added, or added again, without touching other rows.
        """
        return (*self.partition_by, "landed") if self.lands else self.partition_by

    @property
    def schema(self) -> T.StructType:
        return T.StructType([T.StructField(c.name, SPARK_TYPES[c.rule]) for c in self.columns])

    @property
    def json_keys(self) -> list[str]:
        keys: list[str] = []
        for c in self.columns:
            if c.rule == REG_SOURCE_NAME:
                continue
            for k in c.json_keys:
                if k not in keys:
                    keys.append(k)
        for k in self.extra_keys:
            if k not in keys:
                keys.append(k)
        return keys


def _cols(text: str) -> tuple[Col, ...]:
    """Parse ``name[:rule]`` items separated by commas or whitespace."""
    out = []
    for item in text.replace(",", " ").split():
        name, _, rule = item.partition(":")
        out.append(Col(name, rule or STRING))
    return tuple(out)


def _spec(table, source, log, text, *, replace_whole=False, overrides=(), extra_keys=()):
    cols = list(_cols(text))
    by_name = {c.name: i for i, c in enumerate(cols)}
    for col in overrides:
        cols[by_name[col.name]] = col
    return LogSpec(table, source, log, tuple(cols), replace_whole, tuple(extra_keys))


L, LN, M, SC, SC0, TS = LONG, LONG_OR_NULL, MONEY, SCORE, SCORE_OR_ZERO, TIMESTAMP

SPECS: dict[str, LogSpec] = {}


def _add(spec: LogSpec) -> None:
    SPECS[spec.table] = spec


# Members
_add(_spec("dwd_base_website", "member_dims", "baswewebsite.log",
           f"siteid:{L} sitename siteurl delete:{L} createtime creator dn", replace_whole=True))
_add(_spec("dwd_member", "member_logs", "member.log",
           f"uid:{LN} ad_id:{L} birthday email fullname:{MASK_NAME} iconurl lastlogin mailaddr memberlevel "
           f"password:{MASK_PASSWORD} paymoney phone:{MASK_PHONE} qq register regupdatetime unitname userip "
           "zipcode dt dn"))
_add(_spec("dwd_member_regtype", "member_logs", "memberRegtype.log",
           f"uid:{L} appkey appregurl bdp_uuid createtime isranreg regsource regsourcename:{REG_SOURCE_NAME} "
           f"websiteid:{L} dt dn"))
_add(_spec("dwd_base_ad", "member_dims", "baseadlog.log", f"adid:{L} adname dn", replace_whole=True))
_add(_spec("dwd_pcentermempaymoney", "member_logs", "pcentermempaymoney.log",
           f"uid:{L} paymoney:{M} siteid:{L} vip_id:{L} dt dn"))
_add(_spec("dwd_vip_level", "member_dims", "pcenterMemViplevel.log",
           f"vip_id:{L} vip_level start_time end_time last_modify_time max_free min_free next_level operator dn",
           replace_whole=True))

# Quizzes
_add(_spec("dwd_qz_chapter", "quiz_dims", "QzChapter.log",
           f"chapterid:{L} chapterlistid:{L} chaptername sequence showstatus creator createtime courseid:{L} "
           f"chapternum:{L} outchapterid:{L} dt dn"))
_add(_spec("dwd_qz_chapter_list", "quiz_dims", "QzChapterList.log",
           f"chapterlistid:{L} chapterlistname courseid:{L} chapterallnum:{L} sequence status creator createtime dt dn"))
_add(_spec("dwd_qz_point", "quiz_dims", "QzPoint.log",
           f"pointid:{L} courseid:{L} pointname pointyear chapter creator createtime status modifystatus "
           f"excisenum:{L} pointlistid:{L} chapterid:{L} sequence pointdescribe pointlevel typelist score:{SC} "
           "thought remid pointnamelist typelistids pointlist dt dn"))
_add(_spec("dwd_qz_point_question", "quiz_dims", "QzPointQuestion.log",
           f"pointid:{L} questionid:{L} questype:{L} creator createtime dt dn",
           overrides=[Col("questype", L, ("questtype", "questype"))]))
_add(_spec("dwd_qz_site_course", "quiz_dims", "QzSiteCourse.log",
           f"sitecourseid:{L} siteid:{L} courseid:{L} sitecoursename coursechapter sequence status creator "
           f"createtime helppaperstatus servertype boardid:{L} showstatus dt dn"))
_add(_spec("dwd_qz_course", "quiz_dims", "QzCourse.log",
           f"courseid:{L} majorid:{L} coursename coursechapter sequence isadvc creator createtime status "
           f"chapterlistid:{L} pointlistid:{L} dt dn",
           overrides=[Col("sequence", STRING, ("sequnece", "sequence"))]))
_add(_spec("dwd_qz_course_edusubject", "quiz_dims", "QzCourseEduSubject.log",
           f"courseeduid:{L} edusubjectid:{L} courseid:{L} creator createtime majorid:{L} dt dn"))
_add(_spec("dwd_qz_website", "quiz_dims", "QzWebsite.log",
           f"siteid:{L} sitename domain sequence multicastserver templateserver status creator createtime "
           "multicastgateway multicastport dt dn"))
_add(_spec("dwd_qz_major", "quiz_dims", "QzMajor.log",
           f"majorid:{L} businessid:{L} siteid:{L} majorname shortname status sequence creator createtime "
           "columm_sitetype dt dn"))
_add(_spec("dwd_qz_business", "quiz_dims", "QzBusiness.log",
           f"businessid:{L} businessname sequence status creator createtime siteid:{L} dt dn"))
_add(_spec("dwd_qz_paper_view", "quiz_dims", "QzPaperView.log",
           f"paperviewid:{L} paperid:{L} paperviewname paperparam openstatus explainurl iscontest contesttime "
           f"conteststarttime contestendtime contesttimelimit dayiid:{L} status creator createtime "
           f"paperviewcatid:{L} modifystatus description papertype downurl paperuse paperdifficult testreport "
           "paperuseshow dt dn"))
_add(_spec("dwd_qz_center_paper", "quiz_dims", "QzCenterPaper.log",
           f"paperviewid:{L} centerid:{L} openstatus sequence creator createtime dt dn"))
_add(_spec("dwd_qz_paper", "quiz_dims", "QzPaper.log",
           f"paperid:{L} papercatid:{L} courseid:{L} paperyear chapter suitnum papername status creator "
           f"createtime totalscore:{SC} chapterid:{L} chapterlistid:{L} dt dn"))
_add(_spec("dwd_qz_center", "quiz_dims", "QzCenter.log",
           f"centerid:{L} centername centeryear centertype openstatus centerparam description creator "
           "createtime sequence provideuser centerviewtype stage dt dn"))
_add(_spec("dwd_qz_question", "quiz_dims", "QzQuestion.log",
           f"questionid:{L} parentid:{L} questypeid:{L} quesviewtype:{L} content answer analysis limitminute "
           f"score:{SC0} splitscore:{SC0} status optnum:{L} lecture creator createtime modifystatus attanswer "
           "questag vanalysisaddr difficulty quesskill vdeoaddr dt dn"))
_add(_spec("dwd_qz_question_type", "quiz_dims", "QzQuestionType.log",
           f"quesviewtype:{L} viewtypename questypeid:{L} description status creator createtime papertypename "
           "sequence remark splitscoretype dt dn"))
_add(_spec("dwd_qz_member_paper_question", "answer_log", None,
           f"userid:{L} paperviewid:{L} chapterid:{L} sitecourseid:{L} questionid:{L} majorid:{L} useranswer "
           f"istrue lasttime opertype paperid:{L} spendtime:{L} score:{SC} question_answer:{L} dt dn"))

# Course sales
_add(_spec("dwd_sale_course", "course_catalog", None,
           f"courseid:{LN} coursename status pointlistid:{LN} majorid:{LN} chapterid:{LN} chaptername "
           f"edusubjectid:{LN} edusubjectname teacherid:{LN} teachername coursemanager money:{M} dt dn"))
_add(_spec("dwd_course_pay", "course_pay_log", None,
           f"orderid:{LN} discount:{M} paymoney:{M} createtime:{TS} dt dn"))
_add(_spec("dwd_course_shopping_cart", "cart_log", None,
           f"courseid:{LN} orderid:{LN} coursename discount:{M} sellmoney:{M} createtime:{TS} dt dn"))

# Read where subject areas meet; no load job stores them.
_add(_spec("order_member", "order_log", None, f"orderid:{LN} uid:{LN} dt dn"))
_add(_spec("course_link", "course_links", None, f"courseid:{LN} quizcourseid:{LN} dn"))

MEMBER_TABLES = [
    "dwd_base_website",
    "dwd_member",
    "dwd_member_regtype",
    "dwd_base_ad",
    "dwd_pcentermempaymoney",
    "dwd_vip_level",
]
QUIZ_TABLES = [
    "dwd_qz_chapter",
    "dwd_qz_chapter_list",
    "dwd_qz_point",
    "dwd_qz_point_question",
    "dwd_qz_site_course",
    "dwd_qz_course",
    "dwd_qz_course_edusubject",
    "dwd_qz_website",
    "dwd_qz_major",
    "dwd_qz_business",
    "dwd_qz_paper_view",
    "dwd_qz_center_paper",
    "dwd_qz_paper",
    "dwd_qz_center",
    "dwd_qz_question",
    "dwd_qz_question_type",
    "dwd_qz_member_paper_question",
]
SALES_TABLES = ["dwd_sale_course", "dwd_course_pay", "dwd_course_shopping_cart"]
