"""DuckDB SQL stating what the jobs return, used to check the Spark jobs.

The SQL runs over the landed tables registered as DuckDB views under their
own names.  Detail tables are derived from the same column specs as the
Spark ingest, but through DuckDB's own JSON functions, so a mistake in the
Spark expressions shows up as a difference.  Queries whose result is
approximate or model-based have no SQL here.
"""

from __future__ import annotations

from campuslake.functions.columns import REG_SOURCE_NAMES, SCORE_BANDS
from campuslake.sources import specs as S

DEFAULT_DAY = "20260601"
DEFAULT_AS_OF = "2026-05-31"

# A line is one JSON object (json_type is only asked about valid JSON).
IS_OBJECT = "coalesce(CASE WHEN json_valid(line) THEN json_type(line) = 'OBJECT' END, false)"

_NUMBER = r"(-?(?:0|[1-9][0-9]*)(?:\.[0-9]+)?(?:[eE][-+]?[0-9]+)?)"


def _value(key: str, exact: bool) -> str:
    plain = f"json_extract_string(line, '$.{key}')"
    if not exact:
        return plain
    raw = f"""regexp_extract(line, '"{key}"\\s*:\\s*{_NUMBER}\\s*[,}}]', 1)"""
    return f"(CASE WHEN json_type(line, '$.{key}') = 'DOUBLE' THEN coalesce(nullif({raw}, ''), {plain}) ELSE {plain} END)"


def _text(col: S.Col, exact: bool) -> str:
    vals = [_value(k, exact) for k in col.json_keys]
    return vals[0] if len(vals) == 1 else f"coalesce({', '.join(vals)})"


def _rule(col: S.Col) -> str:
    r = col.rule
    if r == S.REG_SOURCE_NAME:
        cases = " ".join(f"WHEN '{k}' THEN '{v}'" for k, v in REG_SOURCE_NAMES.items())
        return f"(CASE json_extract_string(line, '$.regsource') {cases} ELSE 'other' END)"
    v = _text(col, r in (S.STRING, S.MASK_NAME, S.MASK_PHONE))
    if r == S.STRING:
        return v
    if r in (S.LONG, S.LONG_OR_NULL):
        default = "0" if r == S.LONG else "NULL"
        return (
            f"(CASE WHEN {v} IS NULL OR {v} = '' THEN CAST({default} AS BIGINT) "
            f"WHEN regexp_full_match({v}, '-?[0-9]+') THEN TRY_CAST({v} AS BIGINT) END)"
        )
    if r == S.MONEY:
        return f"TRY_CAST({v} AS DECIMAL(10,4))"
    if r == S.SCORE:
        return f"TRY_CAST({v} AS DECIMAL(4,1))"
    if r == S.SCORE_OR_ZERO:
        return f"(CASE WHEN {v} IS NULL OR {v} = '' THEN CAST(0 AS DECIMAL(4,1)) ELSE TRY_CAST({v} AS DECIMAL(4,1)) END)"
    if r == S.TIMESTAMP:
        return (
            f"(CASE WHEN regexp_full_match({v}, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}} [0-9]{{2}}:[0-9]{{2}}:[0-9]{{2}}') "
            f"THEN TRY_CAST({v} AS TIMESTAMP) END)"
        )
    if r == S.MASK_NAME:
        return f"(CASE WHEN {v} IS NULL OR {v} = '' THEN NULL ELSE substr({v}, 1, 1) || 'xx' END)"
    if r == S.MASK_PHONE:
        return f"(CASE WHEN {v} IS NULL OR length({v}) < 11 THEN NULL ELSE substr({v}, 1, 3) || '*****' || substr({v}, 8, 4) END)"
    if r == S.MASK_PASSWORD:
        return "'******'"
    raise ValueError(r)


def detail_sql(table: str) -> str:
    """SELECT producing the typed rows of detail table ``table``."""
    spec = S.SPECS[table]
    cols = ",\n  ".join(f"{_rule(c)} AS {c.name}" for c in spec.columns)
    source = f"(SELECT CASE WHEN {IS_OBJECT} THEN line END AS line FROM {spec.source}"
    source += f" WHERE log = '{spec.log}')" if spec.log else ")"
    return f"SELECT\n  {cols}\nFROM {source}\nWHERE line IS NOT NULL"


def _with(**tables: str) -> str:
    return "WITH " + ",\n".join(f"{alias} AS ({detail_sql(t)})" for alias, t in tables.items())


INGEST_QUERIES = {
    "ingest_base_website": "dwd_base_website",
    "ingest_member": "dwd_member",
    "ingest_member_regtype": "dwd_member_regtype",
    "ingest_base_ad": "dwd_base_ad",
    "ingest_member_payment": "dwd_pcentermempaymoney",
    "ingest_vip_level": "dwd_vip_level",
    "ingest_qz_chapter": "dwd_qz_chapter",
    "ingest_qz_chapter_list": "dwd_qz_chapter_list",
    "ingest_qz_point": "dwd_qz_point",
    "ingest_qz_point_question": "dwd_qz_point_question",
    "ingest_qz_site_course": "dwd_qz_site_course",
    "ingest_qz_course": "dwd_qz_course",
    "ingest_qz_course_edusubject": "dwd_qz_course_edusubject",
    "ingest_qz_website": "dwd_qz_website",
    "ingest_qz_major": "dwd_qz_major",
    "ingest_qz_business": "dwd_qz_business",
    "ingest_qz_paper_view": "dwd_qz_paper_view",
    "ingest_qz_center_paper": "dwd_qz_center_paper",
    "ingest_qz_paper": "dwd_qz_paper",
    "ingest_qz_center": "dwd_qz_center",
    "ingest_qz_question": "dwd_qz_question",
    "ingest_qz_question_type": "dwd_qz_question_type",
    "ingest_qz_answer": "dwd_qz_member_paper_question",
    "ingest_sale_course": "dwd_sale_course",
    "ingest_course_pay": "dwd_course_pay",
    "ingest_course_shopping_cart": "dwd_course_shopping_cart",
}

# ----------------------------------------------------------------- members

_WIDE_OTHER = [
    "ad_id", "fullname", "iconurl", "lastlogin", "mailaddr", "memberlevel", "password", "phone", "qq", "register",
    "regupdatetime", "unitname", "userip", "zipcode", "appkey", "appregurl", "bdp_uuid", "isranreg", "regsource",
    "regsourcename", "adname", "siteid", "sitename", "siteurl", "site_delete", "site_createtime", "site_creator",
    "vip_max_free", "vip_min_free", "vip_operator",
]


def _member_wide(day: str, zero_filled: bool = False) -> str:
    others = _WIDE_OTHER + (["vip_next_level"] if zero_filled else [])
    order = ", ".join(f"{c} NULLS FIRST" for c in ["reg_createtime", "vip_id", *others])
    siteid = "r.websiteid" if zero_filled else "w.siteid"
    vip_id = "p.vip_id" if zero_filled else "v.vip_id"
    paid = "coalesce(sum(p_paymoney), 0)" if zero_filled else "sum(p_paymoney)"
    next_level = "any_value(vip_next_level) FILTER (WHERE rn = 1)" if zero_filled else "max(vip_next_level)"
    picks = ",\n  ".join(f"any_value({c}) FILTER (WHERE rn = 1) AS {c}" for c in others if c != "vip_next_level")
    return f"""{_with(m='dwd_member', r='dwd_member_regtype', a='dwd_base_ad', w='dwd_base_website',
                     p='dwd_pcentermempaymoney', v='dwd_vip_level')},
j AS (
  SELECT m.uid, m.dn, m.ad_id, m.fullname, m.iconurl, m.lastlogin, m.mailaddr, m.memberlevel, m.password,
         m.phone, m.qq, m.register, m.regupdatetime, m.unitname, m.userip, m.zipcode,
         r.appkey, r.appregurl, r.bdp_uuid, r.createtime AS reg_createtime, r.isranreg, r.regsource,
         r.regsourcename, a.adname, {siteid} AS siteid, w.sitename, w.siteurl, w.delete AS site_delete,
         w.createtime AS site_createtime, w.creator AS site_creator, {vip_id} AS vip_id, v.vip_level,
         v.start_time AS vip_start_time, v.end_time AS vip_end_time,
         v.last_modify_time AS vip_last_modify_time, v.max_free AS vip_max_free, v.min_free AS vip_min_free,
         v.next_level AS vip_next_level, v.operator AS vip_operator, p.paymoney AS p_paymoney
  FROM m
  LEFT JOIN r ON m.uid = r.uid AND m.dn = r.dn
  LEFT JOIN a ON m.ad_id = a.adid AND m.dn = a.dn
  LEFT JOIN w ON r.websiteid = w.siteid AND m.dn = w.dn
  LEFT JOIN p ON m.uid = p.uid AND m.dn = p.dn
  LEFT JOIN v ON p.vip_id = v.vip_id AND m.dn = v.dn
  WHERE m.dt = '{day}'
),
ranked AS (SELECT *, row_number() OVER (PARTITION BY uid, dn ORDER BY {order}) AS rn FROM j)
SELECT uid,
  {picks},
  CAST({paid} AS DECIMAL(20,4)) AS paymoney,
  any_value(reg_createtime) FILTER (WHERE rn = 1) AS reg_createtime,
  any_value(vip_id) FILTER (WHERE rn = 1) AS vip_id,
  max(vip_level) AS vip_level, min(vip_start_time) AS vip_start_time, max(vip_end_time) AS vip_end_time,
  max(vip_last_modify_time) AS vip_last_modify_time, {next_level} AS vip_next_level,
  '{day}' AS dt, dn
FROM ranked GROUP BY uid, dn"""


_WIDE_COLUMNS = [
    "uid", "ad_id", "fullname", "iconurl", "lastlogin", "mailaddr", "memberlevel", "password", "paymoney",
    "phone", "qq", "register", "regupdatetime", "unitname", "userip", "zipcode", "appkey", "appregurl",
    "bdp_uuid", "reg_createtime", "isranreg", "regsource", "regsourcename", "adname", "siteid", "sitename",
    "siteurl", "site_delete", "site_createtime", "site_creator", "vip_id", "vip_level", "vip_start_time",
    "vip_end_time", "vip_last_modify_time", "vip_max_free", "vip_min_free", "vip_next_level", "vip_operator",
    "dt", "dn",
]


def member_wide(day: str = DEFAULT_DAY, zero_filled: bool = False) -> str:
    return f"SELECT {', '.join(_WIDE_COLUMNS)} FROM ({_member_wide(day, zero_filled)})"


def members_by(column: str, day: str = DEFAULT_DAY) -> str:
    return f"SELECT {column}, count(*) AS num, '{day}' AS dt, dn FROM ({member_wide(day)}) GROUP BY {column}, dn"


def top3_paying_members(day: str = DEFAULT_DAY) -> str:
    return f"""SELECT uid, memberlevel, register, appregurl, regsourcename, adname, sitename, vip_level, paymoney,
  CAST(rownum AS INTEGER) AS rownum, dt, dn
FROM (SELECT *, row_number() OVER (PARTITION BY dn, memberlevel ORDER BY paymoney DESC NULLS LAST,
                                   uid ASC NULLS LAST) AS rownum
      FROM ({member_wide(day)}))
WHERE rownum <= 3"""


def _increments(day_filter: str) -> str:
    return f"""{_with(p='dwd_pcentermempaymoney', v='dwd_vip_level')},
inc AS (
  SELECT p.uid, p.dn, p.dt, CAST(sum(coalesce(p.paymoney, 0)) AS DECIMAL(20,4)) AS paymoney,
         max(v.vip_level) AS vip_level
  FROM p JOIN v ON p.vip_id = v.vip_id AND p.dn = v.dn
  WHERE {day_filter}
  GROUP BY p.uid, p.dn, p.dt
)"""


def member_daily_payment(day: str = DEFAULT_DAY) -> str:
    date = f"{day[:4]}-{day[4:6]}-{day[6:]}"
    return f"""{_increments(f"p.dt = '{day}'")}
SELECT uid, paymoney, vip_level, '{date}' AS start_time, '9999-12-31' AS end_time, dn FROM inc"""


def member_history_backfill() -> str:
    return f"""{_increments("p.dt IS NOT NULL")},
dated AS (
  SELECT uid, dn, paymoney, vip_level,
         strftime(TRY_CAST(substr(dt, 1, 4) || '-' || substr(dt, 5, 2) || '-' || substr(dt, 7, 2) AS DATE),
                  '%Y-%m-%d') AS start_time
  FROM inc
)
SELECT uid,
  CAST(sum(paymoney) OVER (PARTITION BY uid, dn ORDER BY start_time ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
       AS DECIMAL(20,4)) AS paymoney,
  vip_level, start_time,
  coalesce(lead(start_time) OVER (PARTITION BY uid, dn ORDER BY start_time), '9999-12-31') AS end_time, dn
FROM dated WHERE start_time IS NOT NULL"""


def member_history_asof(date: str = DEFAULT_AS_OF) -> str:
    return f"""SELECT uid, dn, paymoney, vip_level, start_time FROM (
  SELECT uid, dn, TRY_CAST(paymoney AS DECIMAL(20,4)) AS paymoney, vip_level, start_time,
         row_number() OVER (PARTITION BY uid, dn ORDER BY start_time DESC,
                            TRY_CAST(paymoney AS DECIMAL(20,4)) DESC NULLS LAST, vip_level DESC NULLS LAST) AS rn
  FROM member_zipper WHERE start_time <= '{date}' AND end_time > '{date}'
) WHERE rn = 1"""


VIP_LEVEL_CHANGES = """WITH v AS (
  SELECT DISTINCT uid, dn, start_time, end_time, CAST(paymoney AS VARCHAR) AS paymoney, vip_level FROM member_zipper
), p AS (
  SELECT uid, dn,
    lag(vip_level) OVER w AS from_level, vip_level AS to_level, row_number() OVER w AS rn
  FROM v WINDOW w AS (PARTITION BY uid, dn ORDER BY start_time, end_time, paymoney, vip_level)
)
SELECT dn, from_level, to_level, count(*) AS changes, count(DISTINCT uid) AS members
FROM p WHERE rn > 1 AND from_level IS DISTINCT FROM to_level
GROUP BY dn, from_level, to_level"""


def site_daily_kpis() -> str:
    return f"""{_with(m='dwd_member', r='dwd_member_regtype', p='dwd_pcentermempaymoney')},
u AS (
  SELECT dt, dn, 1 AS m, 0 AS r, CAST(NULL AS BIGINT) AS payer, CAST(NULL AS DECIMAL(10,4)) AS amount FROM m
  UNION ALL SELECT dt, dn, 0, 1, NULL, NULL FROM r
  UNION ALL SELECT dt, dn, 0, 0, uid, paymoney FROM p
)
SELECT dt, dn, sum(m) AS new_members, sum(r) AS registrations, count(DISTINCT payer) AS payers,
  CAST(coalesce(sum(amount), 0) AS DECIMAL(20,4)) AS paid
FROM u GROUP BY dt, dn"""


def member_payment_cohorts() -> str:
    return f"""{_with(m='dwd_member', p='dwd_pcentermempaymoney')},
j AS (SELECT uid, dn, min(dt) AS join_dt FROM m WHERE uid IS NOT NULL GROUP BY uid, dn),
c AS (SELECT dn, join_dt, count(*) AS cohort_size FROM j GROUP BY dn, join_dt),
d AS (
  SELECT j.dn, j.join_dt, j.uid,
    CAST(date_diff('day', TRY_STRPTIME(j.join_dt, '%Y%m%d'), TRY_STRPTIME(p.dt, '%Y%m%d')) AS INTEGER) AS days_after
  FROM j JOIN p ON j.uid = p.uid AND j.dn = p.dn
)
SELECT d.dn, d.join_dt, d.days_after, count(DISTINCT d.uid) AS members, c.cohort_size
FROM d JOIN c ON d.dn = c.dn AND d.join_dt = c.join_dt
WHERE d.days_after >= 0
GROUP BY d.dn, d.join_dt, d.days_after, c.cohort_size"""


# ----------------------------------------------------------------- quizzes


def _dims(day: str) -> str:
    return f"""{_with(ch='dwd_qz_chapter', cl='dwd_qz_chapter_list', pt='dwd_qz_point', pq='dwd_qz_point_question',
                     sc='dwd_qz_site_course', co='dwd_qz_course', su='dwd_qz_course_edusubject',
                     ma='dwd_qz_major', ws='dwd_qz_website', bu='dwd_qz_business', pv='dwd_qz_paper_view',
                     cp='dwd_qz_center_paper', ce='dwd_qz_center', pa='dwd_qz_paper', qu='dwd_qz_question',
                     qt='dwd_qz_question_type', an='dwd_qz_member_paper_question')},
dim_chapter AS (
  SELECT ch.chapterid, ch.chapterlistid, ch.chaptername, ch.sequence, ch.showstatus, ch.showstatus AS status,
    ch.creator AS chapter_creator, ch.createtime AS chapter_createtime, ch.courseid AS chapter_courseid,
    ch.chapternum, cl.chapterallnum, ch.outchapterid, cl.chapterlistname, pt.pointid, pq.questionid,
    pq.questype, pt.pointname, pt.pointyear, pt.chapter, pt.excisenum, pt.pointlistid, pt.pointdescribe,
    pt.pointlevel, pt.typelist, pt.score AS point_score, pt.thought, pt.remid, pt.pointnamelist,
    pt.typelistids, pt.pointlist, ch.dt, ch.dn
  FROM ch JOIN cl ON ch.chapterlistid = cl.chapterlistid AND ch.dn = cl.dn AND cl.dt = '{day}'
  JOIN pt ON ch.chapterid = pt.chapterid AND ch.dn = pt.dn AND pt.dt = '{day}'
  JOIN pq ON pt.pointid = pq.pointid AND pt.dn = pq.dn AND pq.dt = '{day}'
  WHERE ch.dt = '{day}'
),
dim_course AS (
  SELECT sc.sitecourseid, sc.siteid, sc.courseid, sc.sitecoursename, sc.coursechapter, sc.sequence, sc.status,
    sc.creator AS sitecourse_creator, sc.createtime AS sitecourse_createtime, sc.helppaperstatus,
    sc.servertype, sc.boardid, sc.showstatus, co.majorid, co.coursename, co.isadvc, co.chapterlistid,
    co.pointlistid, su.courseeduid, su.edusubjectid, sc.dt, sc.dn
  FROM sc JOIN co ON sc.courseid = co.courseid AND sc.dn = co.dn AND co.dt = '{day}'
  JOIN su ON sc.courseid = su.courseid AND sc.dn = su.dn AND su.dt = '{day}'
  WHERE sc.dt = '{day}'
),
dim_major AS (
  SELECT ma.majorid, ma.businessid, ma.siteid, ma.majorname, ma.shortname, ma.status, ma.sequence,
    ma.creator AS major_creator, ma.createtime AS major_createtime, bu.businessname, ws.sitename, ws.domain,
    ws.multicastserver, ws.templateserver, ws.multicastgateway, ws.multicastport, ma.dt, ma.dn
  FROM ma JOIN ws ON ma.siteid = ws.siteid AND ma.dn = ws.dn AND ws.dt = '{day}'
  JOIN bu ON ma.businessid = bu.businessid AND ma.dn = bu.dn AND bu.dt = '{day}'
  WHERE ma.dt = '{day}'
),
cpd AS (SELECT * FROM cp WHERE dt = '{day}'),
ced AS (SELECT * FROM ce WHERE dt = '{day}'),
dim_paper AS (
  SELECT pv.paperviewid, pv.paperid, pv.paperviewname, pv.paperparam, pv.openstatus, pv.explainurl,
    pv.iscontest, pv.contesttime, pv.conteststarttime, pv.contestendtime, pv.contesttimelimit, pv.dayiid,
    pv.status, pv.creator AS paper_view_creator, pv.createtime AS paper_view_createtime, pv.paperviewcatid,
    pv.modifystatus, pv.description, pv.paperuse, pv.paperdifficult, pv.testreport, pv.paperuseshow,
    cpd.centerid, cpd.sequence, ced.centername, ced.centeryear, ced.centertype, ced.provideuser,
    ced.centerviewtype, ced.stage, pa.papercatid, pa.courseid, pa.paperyear, pa.suitnum, pa.papername,
    pa.totalscore, pa.chapterid, pa.chapterlistid, pv.dt, pv.dn
  FROM pv LEFT JOIN cpd ON pv.paperviewid = cpd.paperviewid AND pv.dn = cpd.dn
  LEFT JOIN ced ON cpd.centerid = ced.centerid AND pv.dn = ced.dn
  JOIN pa ON pv.paperid = pa.paperid AND pv.dn = pa.dn AND pa.dt = '{day}'
  WHERE pv.dt = '{day}'
),
dim_question AS (
  SELECT qu.questionid, qu.parentid, qu.questypeid, qu.quesviewtype, qu.content, qu.answer, qu.analysis,
    qu.limitminute, qu.score, qu.splitscore, qu.status, qu.optnum, qu.lecture, qu.creator, qu.createtime,
    qu.modifystatus, qu.attanswer, qu.questag, qu.vanalysisaddr, qu.difficulty, qu.quesskill, qu.vdeoaddr,
    qt.viewtypename, qt.papertypename, qt.remark, qt.splitscoretype, qt.description, qu.dt, qu.dn
  FROM qu JOIN qt ON qu.questypeid = qt.questypeid AND qu.dn = qt.dn AND qt.dt = '{day}'
  WHERE qu.dt = '{day}'
),
detail AS (
  SELECT an.userid, an.paperviewid, an.questionid, an.score, an.spendtime,
    an.question_answer AS user_question_answer, an.dt, an.dn,
    c2.chaptername, c2.pointname, c3.sitecoursename, c3.coursename, c4.majorname, c4.shortname,
    c5.paperviewname, c5.papername
  FROM an
  JOIN dim_course c3 ON an.sitecourseid = c3.sitecourseid AND an.dn = c3.dn
  JOIN dim_chapter c2 ON an.chapterid = c2.chapterid AND an.dn = c2.dn
  JOIN dim_major c4 ON an.majorid = c4.majorid AND an.dn = c4.dn
  JOIN dim_paper c5 ON an.paperviewid = c5.paperviewid AND an.dn = c5.dn
  JOIN dim_question c6 ON an.questionid = c6.questionid AND an.dn = c6.dn
  WHERE an.dt = '{day}'
)"""


# Source of each answer detail column: table alias and column there.
_DETAIL_SOURCES = {
    "an": "userid useranswer istrue lasttime opertype spendtime chapterid sitecourseid majorid paperviewid "
          "questionid score dt dn",
    "c2": "chaptername chapternum chapterallnum outchapterid chapterlistname pointid questype pointyear chapter "
          "pointname excisenum pointdescribe pointlevel typelist point_score thought remid pointnamelist "
          "typelistids pointlist chapterlistid pointlistid",
    "c3": "courseid siteid sitecoursename coursechapter servertype helppaperstatus boardid showstatus coursename "
          "isadvc courseeduid edusubjectid",
    "c4": "businessid majorname shortname major_creator major_createtime businessname sitename domain "
          "multicastserver templateserver multicastgateway multicastport",
    "c5": "paperid paperviewname paperparam openstatus explainurl iscontest contesttime conteststarttime "
          "contestendtime contesttimelimit dayiid paper_view_creator paper_view_createtime paperviewcatid "
          "modifystatus description paperuse testreport centerid centername centeryear centertype provideuser "
          "centerviewtype papercatid paperyear suitnum papername totalscore",
    "c6": "questypeid quesviewtype splitscore lecture quesskill vdeoaddr",
}
_DETAIL_RENAMES = {
    "course_sequence": "c3.sequence", "course_status": "c3.status", "course_creator": "c3.sitecourse_creator",
    "course_createtime": "c3.sitecourse_createtime", "major_status": "c4.status", "major_sequence": "c4.sequence",
    "paper_status": "c5.status", "paper_sequence": "c5.sequence", "paper_stage": "c5.stage",
    "user_question_answer": "an.question_answer",
}
_QUESTION_PREFIXED = ["parentid", "content", "answer", "analysis", "limitminute", "creator", "createtime",
                      "modifystatus", "attanswer", "questag", "vanalysisaddr", "difficulty", "description",
                      "splitscoretype"]


def user_paper_detail(day: str = DEFAULT_DAY) -> str:
    from campuslake.plans.quizzes import USER_PAPER_DETAIL_COLUMNS

    where = {c: f"{alias}.{c}" for alias, cols in _DETAIL_SOURCES.items() for c in cols.split()}
    where.update(_DETAIL_RENAMES)
    where.update({f"question_{c}": f"c6.{c}" for c in _QUESTION_PREFIXED})
    cols = ",\n  ".join(f"{where[c]} AS {c}" for c in USER_PAPER_DETAIL_COLUMNS)
    body = _dims(day)
    return f"""{body}
SELECT
  {cols}
FROM an
JOIN dim_course c3 ON an.sitecourseid = c3.sitecourseid AND an.dn = c3.dn
JOIN dim_chapter c2 ON an.chapterid = c2.chapterid AND an.dn = c2.dn
JOIN dim_major c4 ON an.majorid = c4.majorid AND an.dn = c4.dn
JOIN dim_paper c5 ON an.paperviewid = c5.paperviewid AND an.dn = c5.dn
JOIN dim_question c6 ON an.questionid = c6.questionid AND an.dn = c6.dn
WHERE an.dt = '{day}'"""


def dim(name: str, day: str = DEFAULT_DAY) -> str:
    return f"{_dims(day)}\nSELECT * FROM {name}"


def _half_up(num: str, den: str, places: int) -> str:
    """Exact half-up rounding of a non-negative ratio of integers."""
    s = 10**places
    return f"CAST(((2 * {s} * ({num}) + ({den})) // (2 * ({den}))) / {s}.0 AS DECIMAL({2 + places},{places}))"


def _mean_half_up(total_tenths: str, n: str, target: str) -> str:
    """Half-up (away from zero) mean to one place from a sum in tenths."""
    return (
        f"CASE WHEN {n} > 0 THEN CAST(sign({total_tenths}) * ((2 * abs({total_tenths}) + {n}) // (2 * {n})) / 10.0 "
        f"AS {target}) END"
    )


def paper_avg_score_time(day: str = DEFAULT_DAY) -> str:
    return f"""{_dims(day)}
SELECT paperviewid, paperviewname,
  {_mean_half_up("CAST(sum(score) * 10 AS HUGEINT)", "count(score)", "DECIMAL(4,1)")} AS avgscore,
  {_mean_half_up("CAST(sum(spendtime) * 10 AS HUGEINT)", "count(spendtime)", "DECIMAL(10,1)")} AS avgspendtime,
  '{day}' AS dt, dn
FROM detail GROUP BY paperviewid, paperviewname, dn"""


def paper_score_range(day: str = DEFAULT_DAY) -> str:
    return f"""{_dims(day)}
SELECT paperviewid, paperviewname, max(score) AS maxscore, min(score) AS minscore, '{day}' AS dt, dn
FROM detail GROUP BY paperviewid, paperviewname, dn"""


def _band(col: str) -> str:
    parts = []
    for label, low, high in SCORE_BANDS:
        cond = f"{col} >= 0" if low is None else f"{col} > {low}"
        parts.append(f"WHEN {cond} AND {col} <= {high} THEN '{label}'")
    return f"CASE {' '.join(parts)} END"


def paper_band_users(day: str = DEFAULT_DAY) -> str:
    return f"""{_dims(day)}
SELECT paperviewid, paperviewname, score_segment,
  coalesce(string_agg(CAST(userid AS VARCHAR), ',' ORDER BY userid) FILTER (WHERE userid IS NOT NULL), '') AS userids,
  '{day}' AS dt, dn
FROM (SELECT *, {_band("score")} AS score_segment FROM detail)
GROUP BY paperviewid, paperviewname, score_segment, dn"""


def paper_pass_rate(day: str = DEFAULT_DAY) -> str:
    return f"""{_dims(day)}
SELECT paperviewid, paperviewname, passcount, unpasscount,
  {_half_up("passcount", "passcount + unpasscount", 2)} AS rate, '{day}' AS dt, dn
FROM (SELECT paperviewid, paperviewname, dn,
        count(*) FILTER (WHERE score > 60) AS passcount,
        count(*) FILTER (WHERE score >= 0 AND score <= 60) AS unpasscount
      FROM detail GROUP BY paperviewid, paperviewname, dn)
WHERE passcount > 0 AND unpasscount > 0"""


def question_error_rate(day: str = DEFAULT_DAY) -> str:
    return f"""{_dims(day)}
SELECT questionid, errcount, rightcount, {_half_up("errcount", "errcount + rightcount", 2)} AS rate,
  '{day}' AS dt, dn
FROM (SELECT questionid, dn,
        count(*) FILTER (WHERE user_question_answer = 0) AS errcount,
        count(*) FILTER (WHERE user_question_answer = 1) AS rightcount
      FROM detail GROUP BY questionid, dn)
WHERE errcount > 0 AND rightcount > 0"""


def _paper_rank(day: str, order: str) -> str:
    return f"""{_dims(day)}
SELECT userid, paperviewid, paperviewname, chaptername, pointname, sitecoursename, coursename, majorname,
  shortname, papername, score, CAST(rk AS INTEGER) AS rk, dt, dn
FROM (SELECT *, dense_rank() OVER (PARTITION BY paperviewid ORDER BY {order}) AS rk FROM detail)
WHERE rk <= 3"""


def paper_top3_users(day: str = DEFAULT_DAY) -> str:
    return _paper_rank(day, "score DESC NULLS LAST")


def paper_bottom3_users(day: str = DEFAULT_DAY) -> str:
    return _paper_rank(day, "score ASC NULLS FIRST")


def _answers() -> str:
    return _with(an="dwd_qz_member_paper_question")


QUESTION_TOP3_MISSED = f"""{_answers()}
SELECT dt, dn, CAST(rk AS INTEGER) AS rk, questionid, wrong_answers FROM (
  SELECT dt, dn, questionid, wrong_answers,
    row_number() OVER (PARTITION BY dt, dn ORDER BY wrong_answers DESC, questionid ASC) AS rk
  FROM (SELECT dt, dn, questionid, count(*) AS wrong_answers FROM an
        WHERE question_answer = 0 AND questionid IS NOT NULL GROUP BY dt, dn, questionid)
) WHERE rk <= 3"""

USER_PAPER_RESULTS = f"""{_answers()}
SELECT userid, paperviewid, dt, dn, count(*) AS answers, count(*) FILTER (WHERE question_answer = 1) AS "right",
  sum(spendtime) AS spendtime, max(score) AS best_score
FROM an GROUP BY userid, paperviewid, dt, dn"""

CHAPTER_MASTERY = f"""{_answers()}
SELECT userid, chapterid, dn, answers, "right", {_half_up('"right"', "answers", 2)} AS rate FROM (
  SELECT userid, chapterid, dn, count(*) AS answers, count(*) FILTER (WHERE question_answer = 1) AS "right"
  FROM an WHERE question_answer IN (0, 1) GROUP BY userid, chapterid, dn)"""

QUESTION_CORRECT_RATE_SMOOTHED = f"""{_answers()},
j AS (SELECT * FROM an WHERE question_answer IN (0, 1)),
s AS (SELECT dn, avg(CAST(question_answer AS DOUBLE)) AS p FROM j GROUP BY dn)
SELECT q.questionid, q.dn, q.answers, q."right", (q."right" + 20 * s.p) / (q.answers + 20) AS smoothed
FROM (SELECT questionid, dn, count(*) AS answers, count(*) FILTER (WHERE question_answer = 1) AS "right"
      FROM j WHERE questionid IS NOT NULL GROUP BY questionid, dn) q
JOIN s ON q.dn IS NOT DISTINCT FROM s.dn"""

# ------------------------------------------------------------------- sales

_DETAIL_COLUMNS = (
    "c.courseid, s.coursename, s.status, s.pointlistid, s.majorid, s.chapterid, s.chaptername, s.edusubjectid, "
    "s.edusubjectname, s.teacherid, s.teachername, s.coursemanager, s.money, c.orderid, "
    "c.discount AS cart_discount, c.sellmoney, c.createtime AS cart_createtime, p.discount AS pay_discount, "
    "p.paymoney, p.createtime AS pay_createtime, c.dt, c.dn"
)


def sales_detail(day: str | None = DEFAULT_DAY) -> str:
    where = "" if day is None else f"WHERE c.dt = '{day}'"
    return f"""{_with(c='dwd_course_shopping_cart', s='dwd_sale_course', p='dwd_course_pay')}
SELECT {_DETAIL_COLUMNS}
FROM c LEFT JOIN s ON c.courseid = s.courseid AND c.dt = s.dt AND c.dn = s.dn
LEFT JOIN p ON c.orderid = p.orderid AND c.dt = p.dt AND c.dn = p.dn
{where}"""


def course_daily_sales() -> str:
    return f"""SELECT courseid, max(coursename) AS coursename, dt, dn, count(*) AS cart_lines,
  count(DISTINCT orderid) AS orders, count(DISTINCT orderid) FILTER (WHERE paymoney IS NOT NULL) AS paid_orders,
  CAST(sum(sellmoney) AS DECIMAL(20,4)) AS sellmoney
FROM ({sales_detail(None)}) GROUP BY courseid, dt, dn"""


UNPAID_ORDERS = f"""{_with(c='dwd_course_shopping_cart', p='dwd_course_pay')}
SELECT c.orderid, c.dt, c.dn, count(*) AS cart_lines, CAST(sum(c.sellmoney) AS DECIMAL(20,4)) AS sellmoney
FROM c WHERE c.orderid IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM p WHERE p.orderid = c.orderid AND p.dt = c.dt AND p.dn = c.dn)
GROUP BY c.orderid, c.dt, c.dn"""

ORPHAN_PAYMENTS = f"""{_with(c='dwd_course_shopping_cart', p='dwd_course_pay')}
SELECT p.* FROM p
WHERE NOT EXISTS (SELECT 1 FROM c WHERE c.orderid = p.orderid AND c.dt = p.dt AND c.dn = p.dn)"""

HOT_COURSE_DETECTION = f"""{_with(c='dwd_course_shopping_cart')},
k AS (SELECT courseid, dt, dn, count(*) AS cart_lines FROM c GROUP BY courseid, dt, dn),
d AS (SELECT dt, dn, count(*) AS day_lines FROM c GROUP BY dt, dn)
SELECT k.courseid, k.dt, k.dn, k.cart_lines, d.day_lines, k.cart_lines / d.day_lines AS share
FROM k JOIN d ON k.dt IS NOT DISTINCT FROM d.dt AND k.dn IS NOT DISTINCT FROM d.dn
WHERE k.cart_lines >= 0.05 * d.day_lines"""

# ----------------------------------------------------------------- quality

_LINE_TABLES = {
    "member_dims": ("log", "NULL"),
    "quiz_dims": ("log", "NULL"),
    "course_catalog": ("NULL", "NULL"),
    "member_logs": ("log", "landed"),
    "answer_log": ("NULL", "landed"),
    "cart_log": ("NULL", "landed"),
    "course_pay_log": ("NULL", "landed"),
}


def _all_lines() -> str:
    return "\nUNION ALL ".join(
        f"SELECT '{t}' AS source_table, CAST({log} AS VARCHAR) AS log, CAST({landed} AS VARCHAR) AS landed, line "
        f"FROM {t}"
        for t, (log, landed) in _LINE_TABLES.items()
    )


BAD_LINE_QUARANTINE = f"""SELECT source_table, log, landed, line, count(*) AS occurrences
FROM ({_all_lines()})
WHERE NOT {IS_OBJECT}
GROUP BY source_table, log, landed, line"""

DUPLICATE_LINE_REPORT = f"""SELECT source_table, log, line, count(*) AS copies
FROM ({_all_lines()}) GROUP BY source_table, log, line HAVING count(*) > 1"""

LATE_ARRIVAL_REPORT = f"""SELECT source_table, log, dt, landed,
  CAST(date_diff('day', TRY_STRPTIME(dt, '%Y%m%d'), TRY_STRPTIME(landed, '%Y%m%d')) AS INTEGER) AS days_late,
  count(*) AS late_lines
FROM (SELECT source_table, log, landed, CASE WHEN {IS_OBJECT} THEN json_extract_string(line, '$.dt') END AS dt
      FROM ({_all_lines()})
      WHERE landed IS NOT NULL AND {IS_OBJECT})
WHERE dt IS NOT NULL AND dt < landed
GROUP BY source_table, log, dt, landed"""


# --------------------------------------------------------------- streaming

STREAM_MEMBER_PAYMENTS_TOTAL = f"""{_with(p='dwd_pcentermempaymoney')}
SELECT uid, dn, CAST(sum(coalesce(paymoney, 0)) AS DECIMAL(20,4)) AS paymoney, count(*) AS payments,
  max(dt) AS last_dt
FROM p WHERE uid IS NOT NULL GROUP BY uid, dn"""


def _landed_rows(table: str) -> str:
    """As :func:`detail_sql`, with the landing day of each row."""
    spec = S.SPECS[table]
    cols = ",\n  ".join(f"{_rule(c)} AS {c.name}" for c in spec.columns)
    src = f"(SELECT landed, CASE WHEN {IS_OBJECT} THEN line END AS line FROM {spec.source}"
    src += f" WHERE log = '{spec.log}')" if spec.log else ")"
    return f"SELECT landed,\n  {cols}\nFROM {src}\nWHERE line IS NOT NULL"


def _with_landed(alias: str, table: str) -> str:
    return f"WITH {alias} AS ({_landed_rows(table)})"


STREAM_REGISTRATIONS_PER_DAY = f"""{_with_landed('r', 'dwd_member_regtype')}
SELECT dt, dn, count(*) AS registrations FROM r
WHERE date_diff('day', TRY_STRPTIME(dt, '%Y%m%d'), TRY_STRPTIME(landed, '%Y%m%d')) <= 3
GROUP BY dt, dn"""

STREAM_PAPER_LIVE_STATS = f"""{_answers()}
SELECT paperviewid, dt, dn, count(*) AS answers, count(*) FILTER (WHERE score > 60) AS passed,
  {_mean_half_up("CAST(sum(score) * 10 AS HUGEINT)", "count(score)", "DECIMAL(4,1)")} AS avgscore
FROM an GROUP BY paperviewid, dt, dn"""

STREAM_BAD_LINE_MONITOR = "\nUNION ALL ".join(
    f"SELECT '{t}' AS source_table, landed, count(*) AS lines, count(*) FILTER (WHERE NOT {IS_OBJECT}) AS bad_lines "
    f"FROM {t} GROUP BY landed"
    for t in ["member_logs", "answer_log", "cart_log", "course_pay_log"]
)


STREAM_SALES_DETAIL = f"""{_with_landed('c', 'dwd_course_shopping_cart')},
{_with_landed('p', 'dwd_course_pay')[5:]},
s AS ({detail_sql('dwd_sale_course')})
SELECT {_DETAIL_COLUMNS}
FROM c LEFT JOIN s ON c.courseid = s.courseid AND c.dt = s.dt AND c.dn = s.dn
LEFT JOIN p ON c.orderid = p.orderid AND c.dt = p.dt AND c.dn = p.dn
  AND date_diff('day', TRY_STRPTIME(c.dt, '%Y%m%d'), TRY_STRPTIME(c.landed, '%Y%m%d')) <= 3
  AND date_diff('day', TRY_STRPTIME(p.dt, '%Y%m%d'), TRY_STRPTIME(p.landed, '%Y%m%d')) <= 3"""


def course_conversion() -> str:
    return f"""WITH d AS ({sales_detail(None)}),
k AS (SELECT courseid, dt, dn, count(*) AS cart_lines, count(DISTINCT orderid) AS orders,
        count(DISTINCT orderid) FILTER (WHERE paymoney IS NOT NULL) AS paid_orders FROM d GROUP BY courseid, dt, dn),
t AS (SELECT dt, dn, count(*) AS day_lines FROM d GROUP BY dt, dn)
SELECT k.courseid, k.dt, k.dn, k.orders, k.paid_orders,
  CASE WHEN k.orders > 0 THEN {_half_up("k.paid_orders", "k.orders", 4).replace("DECIMAL(6,4)", "DECIMAL(5,4)")} END
    AS conversion,
  k.cart_lines >= 0.05 * t.day_lines AS hot
FROM k JOIN t ON k.dt IS NOT DISTINCT FROM t.dt AND k.dn IS NOT DISTINCT FROM t.dn"""


MEMBER_RETENTION = f"""{_with(p='dwd_pcentermempaymoney')},
q AS (SELECT uid, dn, TRY_STRPTIME(dt, '%Y%m%d')::DATE AS day FROM p WHERE uid IS NOT NULL),
v AS (SELECT * FROM q WHERE day IS NOT NULL),
f AS (SELECT uid, dn, min(day) AS first_day FROM v GROUP BY uid, dn),
g AS (
  SELECT f.uid, f.dn, f.first_day,
    max(CASE WHEN date_diff('day', f.first_day, v.day) BETWEEN 1 AND 7 THEN 1 ELSE 0 END) AS in_7,
    max(CASE WHEN date_diff('day', f.first_day, v.day) BETWEEN 1 AND 30 THEN 1 ELSE 0 END) AS in_30
  FROM f LEFT JOIN v ON f.uid = v.uid AND f.dn = v.dn GROUP BY f.uid, f.dn, f.first_day
)
SELECT dn, strftime(first_day, '%Y%m%d') AS first_pay_dt, count(*) AS members, sum(in_7) AS repaid_7d,
  sum(in_30) AS repaid_30d,
  {_half_up("sum(in_7)", "count(*)", 4).replace("DECIMAL(6,4)", "DECIMAL(5,4)")} AS rate_7d,
  {_half_up("sum(in_30)", "count(*)", 4).replace("DECIMAL(6,4)", "DECIMAL(5,4)")} AS rate_30d
FROM g GROUP BY dn, first_day"""


# ---------------------------------------------------------------- history


def member_history(day: str = DEFAULT_DAY) -> str:
    """The stored history with the day's increment merged in."""
    date = f"{day[:4]}-{day[4:6]}-{day[6:]}"
    return f"""{_increments(f"p.dt = '{day}'")},
i AS (SELECT uid, dn, paymoney AS amount, vip_level, '{date}' AS start_time FROM inc),
z AS (SELECT uid, dn, start_time, end_time, vip_level, TRY_CAST(paymoney AS DECIMAL(20,4)) AS stored FROM member_zipper),
keyed AS (
  SELECT z.*, EXISTS (SELECT 1 FROM i WHERE i.uid IS NOT DISTINCT FROM z.uid AND i.dn IS NOT DISTINCT FROM z.dn)
    AS touched
  FROM z
),
amounts AS (
  SELECT uid, dn, start_time, vip_level,
    coalesce(stored, 0) - coalesce(lag(coalesce(stored, 0)) OVER (
      PARTITION BY uid, dn ORDER BY start_time, end_time, coalesce(stored, 0)), 0) AS amount
  FROM keyed WHERE touched
),
versions AS (
  SELECT uid, dn, start_time, vip_level, amount FROM amounts WHERE start_time <> '{date}'
  UNION ALL SELECT uid, dn, start_time, vip_level, amount FROM i
),
merged AS (
  SELECT uid, dn, start_time, max(vip_level) AS vip_level, sum(amount) AS amount
  FROM versions GROUP BY uid, dn, start_time
)
SELECT uid,
  CAST(sum(amount) OVER (PARTITION BY uid, dn ORDER BY start_time ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
       AS DECIMAL(20,4)) AS paymoney,
  vip_level, start_time,
  coalesce(lead(start_time) OVER (PARTITION BY uid, dn ORDER BY start_time), '9999-12-31') AS end_time, dn
FROM merged
UNION ALL
SELECT uid, stored AS paymoney, vip_level, start_time, end_time, dn FROM keyed WHERE NOT touched"""


# ------------------------------------------------------ job summaries


def _count(table: str, sql: str, has_dt: bool = True) -> str:
    dt = "dt" if has_dt else "CAST(NULL AS VARCHAR)"
    return (
        f'SELECT \'{table}\' AS "table", {dt} AS dt, dn, count(*) AS num_rows FROM ({sql}) '
        f"GROUP BY {'dt, ' if has_dt else ''}dn"
    )


def _detail_counts(tables: list[str]) -> list[str]:
    return [_count(t, detail_sql(t), "dt" in [c.name for c in S.SPECS[t].columns]) for t in tables]


def _union(parts: list[str]) -> str:
    return "\nUNION ALL\n".join(f"({p})" for p in parts)


_COUNT_REPORTS = [
    ("ads_register_appregurlnum", "appregurl"),
    ("ads_register_sitenamenum", "sitename"),
    ("ads_register_regsourcenamenum", "regsourcename"),
    ("ads_register_adnamenum", "adname"),
    ("ads_register_memberlevelnum", "memberlevel"),
    ("ads_register_viplevelnum", "vip_level"),
]


def _member_model(day: str) -> list[str]:
    return [_count("dws_member", member_wide(day)), _count("dws_member_zipper", member_history(day), has_dt=False)]


def _member_reports(day: str) -> list[str]:
    parts = [_count(t, members_by(c, day)) for t, c in _COUNT_REPORTS]
    return parts + [_count("ads_register_top3memberpay", top3_paying_members(day))]


def _quiz_model(day: str) -> list[str]:
    dims = [("dws_qz_chapter", "dim_chapter"), ("dws_qz_course", "dim_course"), ("dws_qz_major", "dim_major"),
            ("dws_qz_paper", "dim_paper"), ("dws_qz_question", "dim_question")]
    parts = [_count(t, dim(d, day)) for t, d in dims]
    return parts + [_count("dws_user_paper_detail", f"{_dims(day)}\nSELECT * FROM detail")]


def _quiz_reports(day: str) -> list[str]:
    return [
        _count("ads_paper_avgtimeandscore", paper_avg_score_time(day)),
        _count("ads_paper_maxdetail", paper_score_range(day)),
        _count("ads_top3_userdetail", paper_top3_users(day)),
        _count("ads_low3_userdetail", paper_bottom3_users(day)),
        _count("ads_paper_scoresegment_user", paper_band_users(day)),
        _count("ads_user_paper_detail", paper_pass_rate(day)),
        _count("ads_user_question_detail", question_error_rate(day)),
    ]


_MEMBER_TABLES = ["dwd_base_website", "dwd_member", "dwd_member_regtype", "dwd_base_ad", "dwd_pcentermempaymoney",
                  "dwd_vip_level"]
_QUIZ_TABLES = [t for t in S.SPECS if t.startswith("dwd_qz_")]
_SALES_TABLES = ["dwd_sale_course", "dwd_course_pay", "dwd_course_shopping_cart"]


def job_summaries(day: str = DEFAULT_DAY) -> dict[str, str]:
    """Summary rows (table, dt, dn, num_rows) of the load, model and report jobs."""
    bucketed = [
        _count("dwd_sale_course", detail_sql("dwd_sale_course")),
        _count("dwd_course_pay_cluster", detail_sql("dwd_course_pay")),
        _count("dwd_course_shopping_cart_cluster", detail_sql("dwd_course_shopping_cart")),
    ]
    daily = (
        _detail_counts(_MEMBER_TABLES + _QUIZ_TABLES + _SALES_TABLES)
        + _member_model(day)
        + _quiz_model(day)
        + [_count("dws_salecourse_detail", sales_detail(day))]
        + _member_reports(day)
        + _quiz_reports(day)
    )
    return {
        "member_detail_load": _union(_detail_counts(_MEMBER_TABLES)),
        "quiz_detail_load": _union(_detail_counts(_QUIZ_TABLES)),
        "sales_detail_load": _union(_detail_counts(_SALES_TABLES)),
        "sales_bucketed_load": _union(bucketed),
        "member_model_build": _union(_member_model(day)),
        "member_report_build": _union(_member_reports(day)),
        "quiz_model_build": _union(_quiz_model(day)),
        "quiz_report_build": _union(_quiz_reports(day)),
        "warehouse_daily_run": _union(daily),
    }


LATE_PAYMENT_MATCHES = f"""{_with_landed('p', 'dwd_course_pay')},
c AS ({detail_sql('dwd_course_shopping_cart')})
SELECT dt, dn, count(*) AS late_payments, count(DISTINCT orderid) AS orders,
  CAST(sum(paymoney) AS DECIMAL(20,4)) AS paymoney
FROM p
WHERE date_diff('day', TRY_STRPTIME(dt, '%Y%m%d'), TRY_STRPTIME(landed, '%Y%m%d')) > 3
  AND EXISTS (SELECT 1 FROM c WHERE c.orderid = p.orderid AND c.dt = p.dt AND c.dn = p.dn)
GROUP BY dt, dn"""


# ------------------------------------------------- facts against dimensions, and across areas

_GAP_KEYS = [
    ("dwd_member", "ad_id", "SELECT adid AS value, dn, NULL AS dt FROM ad"),
    ("dwd_member_regtype", "websiteid", "SELECT siteid, dn, NULL FROM ws"),
    ("dwd_pcentermempaymoney", "vip_id", "SELECT vip_id, dn, NULL FROM vl"),
    ("dwd_course_shopping_cart", "courseid", "SELECT courseid, dn, dt FROM sc"),
    ("dwd_qz_member_paper_question", "chapterid", "SELECT chapterid, dn, dt FROM ch JOIN cl USING (chapterlistid, dt, dn) JOIN pt USING (chapterid, dt, dn) JOIN pq USING (pointid, dt, dn)"),
    ("dwd_qz_member_paper_question", "sitecourseid", "SELECT sitecourseid, dn, dt FROM sk JOIN co USING (courseid, dt, dn) JOIN su USING (courseid, dt, dn)"),
    ("dwd_qz_member_paper_question", "majorid", "SELECT majorid, dn, dt FROM mj JOIN qw USING (siteid, dt, dn) JOIN bu USING (businessid, dt, dn)"),
    ("dwd_qz_member_paper_question", "paperviewid", "SELECT paperviewid, dn, dt FROM pv JOIN pp USING (paperid, dt, dn)"),
    ("dwd_qz_member_paper_question", "questionid", "SELECT questionid, dn, dt FROM qu JOIN qt USING (questypeid, dt, dn)"),
]


def dimension_gap_report() -> str:
    ctes = _with(
        ad="dwd_base_ad", ws="dwd_base_website", vl="dwd_vip_level", sc="dwd_sale_course", ch="dwd_qz_chapter", cl="dwd_qz_chapter_list",
        pt="dwd_qz_point", pq="dwd_qz_point_question", sk="dwd_qz_site_course", co="dwd_qz_course", su="dwd_qz_course_edusubject",
        mj="dwd_qz_major", qw="dwd_qz_website", bu="dwd_qz_business", pv="dwd_qz_paper_view", pp="dwd_qz_paper", qu="dwd_qz_question",
        qt="dwd_qz_question_type", **{table: table for table in dict.fromkeys(t for t, _, _ in _GAP_KEYS)},
    )
    parts = [
        f"""SELECT '{table}' AS fact_table, '{key}' AS key_column, f.dt, f.dn, count(*) AS num_rows,
  count(*) FILTER (WHERE d.value IS NULL) AS unmatched, count(DISTINCT f.{key}) FILTER (WHERE d.value IS NULL) AS missing_keys
FROM {table} f LEFT JOIN (SELECT DISTINCT * FROM ({known}) k(value, dn, dt)) d
  ON f.{key} = d.value AND f.dn = d.dn{'' if 'NULL' in known else ' AND f.dt = d.dt'}
GROUP BY f.dt, f.dn"""
        for table, key, known in _GAP_KEYS
    ]
    return ctes + "\n" + "\nUNION ALL ".join(parts)


def dimension_history() -> str:
    copies = []
    for name in [*S.QUIZ_TABLES, *S.SALES_TABLES]:
        if not S.SPECS[name].lands:
            record = ", ".join(f"CAST({c} AS VARCHAR)" for c in S.SPECS[name].schema.names if c not in ("dt", "dn", "creator", "createtime"))
            copies.append(f"""SELECT '{name}' AS "table", dn, [{record}] AS record, dt FROM ({detail_sql(name)}) WHERE dt IS NOT NULL""")
    union = " UNION ".join(copies)
    return f"""WITH r AS ({union}),
d AS (SELECT "table", dn, dt, row_number() OVER w AS day, lead(dt, 1, '99991231') OVER w AS next_dt
  FROM (SELECT DISTINCT "table", dn, dt FROM r) WINDOW w AS (PARTITION BY "table", dn ORDER BY dt)),
g AS (SELECT r.*, next_dt, day - row_number() OVER (PARTITION BY r."table", r.dn, record ORDER BY r.dt) AS run
  FROM r JOIN d ON r."table" = d."table" AND r.dn IS NOT DISTINCT FROM d.dn AND r.dt = d.dt)
SELECT "table", dn, record, min(dt) AS start_dt, max(next_dt) AS end_dt FROM g GROUP BY "table", dn, record, run"""


PAPER_TIME_OUTLIERS = f"""{_with(a='dwd_qz_member_paper_question')}
SELECT paperviewid, dt, dn, userid, questionid, lasttime, spendtime, typical_time
FROM (SELECT *, median(spendtime) OVER (PARTITION BY paperviewid, dn) AS typical_time FROM a WHERE spendtime > 0)
WHERE spendtime > 3 * typical_time"""

MISTAKE_REVIEW_LIST = f"""{_with(a='dwd_qz_member_paper_question', q='dwd_qz_question')},
ranked AS (SELECT *, count(*) OVER w AS answers, count(*) FILTER (WHERE question_answer = 0) OVER w AS wrong_answers,
    row_number() OVER (PARTITION BY userid, questionid, dn
      ORDER BY dt DESC NULLS LAST, lasttime DESC NULLS LAST, question_answer) AS place
  FROM a WHERE question_answer IN (0, 1) AND userid <> 0 AND questionid IS NOT NULL
  WINDOW w AS (PARTITION BY userid, questionid, dn))
SELECT r.userid, r.questionid, r.dn, r.answers, r.wrong_answers, r.dt AS last_dt, r.lasttime,
  max(q.content) AS content, max(q.answer) AS answer, max(q.analysis) AS analysis
FROM ranked r LEFT JOIN q ON q.questionid = r.questionid AND q.dn = r.dn AND q.dt = r.dt
WHERE r.place = 1 AND r.question_answer = 0
GROUP BY ALL"""

_BASKETS = """b AS (SELECT DISTINCT orderid, dt, dn, courseid FROM c JOIN p USING (orderid, dt, dn) WHERE courseid IS NOT NULL)"""

COURSES_BOUGHT_TOGETHER = f"""{_with(c='dwd_course_shopping_cart', p='dwd_course_pay')},
{_BASKETS},
n AS (SELECT dn, courseid, count(*) AS orders FROM b GROUP BY dn, courseid),
s AS (SELECT dn, count(DISTINCT (orderid, dt)) AS baskets FROM b GROUP BY dn)
SELECT x.dn, x.courseid, y.courseid AS other_courseid, count(*) AS orders, any_value(n.orders) AS course_orders,
  count(*) / any_value(n.orders) AS confidence,
  count(*) / any_value(n.orders) / (any_value(m.orders) / any_value(s.baskets)) AS lift
FROM b x JOIN b y ON x.orderid = y.orderid AND x.dt = y.dt AND x.dn = y.dn AND x.courseid <> y.courseid
JOIN n ON n.dn = x.dn AND n.courseid = x.courseid JOIN n m ON m.dn = y.dn AND m.courseid = y.courseid JOIN s ON s.dn = x.dn
GROUP BY x.dn, x.courseid, y.courseid"""

SITE_COURSE_FUNNEL = f"""{_with(r='dwd_member_regtype', a='dwd_qz_member_paper_question', k='dwd_qz_site_course', c='dwd_course_shopping_cart', p='dwd_course_pay', o='order_member', l='course_link')},
{_BASKETS},
m AS (SELECT uid, dn, min(dt) AS day FROM r WHERE uid <> 0 AND dn IS NOT NULL GROUP BY uid, dn),
answered AS (SELECT DISTINCT m.uid, m.dn, m.day, k.courseid
  FROM m JOIN a ON a.userid = m.uid AND a.dn = m.dn AND a.dt >= m.day
  JOIN k ON k.sitecourseid = a.sitecourseid AND k.dt = a.dt AND k.dn = a.dn WHERE k.courseid IS NOT NULL),
bought AS (SELECT DISTINCT m.uid, m.dn, l.quizcourseid AS courseid
  FROM m JOIN o ON o.uid = m.uid AND o.dn = m.dn AND o.dt >= m.day
  JOIN b ON b.orderid = o.orderid AND b.dt = o.dt AND b.dn = o.dn
  JOIN l ON l.courseid = b.courseid AND l.dn = b.dn)
SELECT dn, day AS dt, courseid, (SELECT count(*) FROM m WHERE m.dn = answered.dn AND m.day = answered.day) AS registered,
  count(*) AS answered, count(*) FILTER (WHERE EXISTS (SELECT 1 FROM bought WHERE bought.uid = answered.uid
    AND bought.dn = answered.dn AND bought.courseid = answered.courseid)) AS bought
FROM answered GROUP BY dn, day, courseid"""

MEMBER_ACTIVITY_PROFILE = f"""{_with(m='dwd_member', p='dwd_pcentermempaymoney', a='dwd_qz_member_paper_question', o='order_member', c='dwd_course_pay')},
members AS (SELECT uid, dn, min(dt) AS join_dt, max(dt) AS last_dt FROM m WHERE uid <> 0 AND dn IS NOT NULL GROUP BY uid, dn),
paid AS (SELECT uid, dn, sum(paymoney) AS paid, max(dt) AS last_dt FROM p GROUP BY uid, dn),
answers AS (SELECT userid AS uid, dn, count(*) AS answers, sum(question_answer) AS right_answers, max(dt) AS last_dt
  FROM a WHERE question_answer IN (0, 1) GROUP BY userid, dn),
named AS (SELECT DISTINCT uid, orderid, dt, dn FROM o WHERE orderid IS NOT NULL AND dt IS NOT NULL),
orders AS (SELECT uid, dn, count(*) AS orders, max(dt) AS last_dt FROM named GROUP BY uid, dn),
course AS (SELECT uid, dn, sum(paymoney) AS course_paid FROM named JOIN c USING (orderid, dt, dn) GROUP BY uid, dn)
SELECT uid, dn, join_dt, CAST(coalesce(paid, 0) AS DECIMAL(20,4)) AS paid, coalesce(answers, 0) AS answers,
  CAST(coalesce(right_answers, 0) AS BIGINT) AS right_answers, coalesce(orders, 0) AS orders,
  CAST(coalesce(course_paid, 0) AS DECIMAL(20,4)) AS course_paid,
  greatest(members.last_dt, paid.last_dt, answers.last_dt, orders.last_dt) AS last_dt
FROM members LEFT JOIN paid USING (uid, dn) LEFT JOIN answers USING (uid, dn) LEFT JOIN orders USING (uid, dn)
LEFT JOIN course USING (uid, dn)"""

STUDY_SESSIONS = f"""{_with(a='dwd_qz_member_paper_question')},
t AS (SELECT * FROM (SELECT DISTINCT *, TRY_CAST(lasttime AS TIMESTAMP) AS moment FROM a
  WHERE userid <> 0 AND regexp_full_match(lasttime, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}} [0-9]{{2}}:[0-9]{{2}}:[0-9]{{2}}')) WHERE moment IS NOT NULL),
g AS (SELECT *, CASE WHEN moment - lag(moment) OVER (PARTITION BY userid, dn ORDER BY moment) > INTERVAL 30 MINUTES THEN 1 ELSE 0 END AS starts FROM t),
s AS (SELECT *, sum(starts) OVER (PARTITION BY userid, dn ORDER BY moment) AS sitting FROM g)
SELECT userid, dn, min(moment) AS session_start, max(moment) AS session_end, count(*) AS answers,
  count(*) FILTER (WHERE question_answer = 1) AS right_answers, count(DISTINCT paperviewid) AS papers
FROM s GROUP BY userid, dn, sitting"""

SHARED_WRONG_ANSWERS = f"""{_with(a='dwd_qz_member_paper_question')},
j AS (SELECT * FROM a WHERE userid <> 0 AND questionid IS NOT NULL AND dn IS NOT NULL AND question_answer IN (0, 1)),
w AS (SELECT DISTINCT dn, userid, questionid, lower(trim(useranswer)) AS given FROM j WHERE question_answer = 0 AND trim(useranswer) <> ''),
p AS (SELECT x.dn, x.userid, y.userid AS other_userid, count(DISTINCT x.questionid) AS same_wrong
  FROM w x JOIN w y ON x.dn = y.dn AND x.questionid = y.questionid AND x.given = y.given AND x.userid < y.userid
  GROUP BY ALL HAVING count(DISTINCT x.questionid) >= 2),
q AS (SELECT DISTINCT dn, userid, questionid FROM j)
SELECT p.dn, p.userid, p.other_userid, any_value(same_wrong) AS same_wrong, count(*) AS common_questions
FROM p JOIN q x ON x.dn = p.dn AND x.userid = p.userid JOIN q y ON y.dn = p.dn AND y.userid = p.other_userid AND y.questionid = x.questionid
GROUP BY p.dn, p.userid, p.other_userid"""

COURSE_REVENUE = f"""{_with(c0='dwd_course_shopping_cart', p0='dwd_course_pay')},
c AS (SELECT DISTINCT * FROM c0),
p AS (SELECT *, row_number() OVER () AS payment FROM (SELECT DISTINCT * FROM p0 WHERE paymoney IS NOT NULL)),
d AS (SELECT p.*, (SELECT max(c.dt) FROM c WHERE c.orderid = p.orderid AND c.dn = p.dn AND c.dt <= p.dt) AS cart_dt FROM p),
l AS (SELECT d.*, c.courseid, c.orderid IS NOT NULL AS found, CASE WHEN c.sellmoney > 0 THEN CAST(c.sellmoney AS DOUBLE) ELSE 0 END AS weight
  FROM d LEFT JOIN c ON c.orderid = d.orderid AND c.dn = d.dn AND c.dt = d.cart_dt),
s AS (SELECT *, sum(weight) OVER (PARTITION BY payment) AS total, count(*) OVER (PARTITION BY payment) AS lines FROM l)
SELECT courseid, dt, dn, count(DISTINCT payment) AS payments,
  sum(paymoney * CASE WHEN total > 0 THEN weight / total ELSE 1 / lines END) AS revenue
FROM s GROUP BY courseid, dt, dn"""

COURSE_RECOMMENDATIONS = f"""{_with(c='dwd_course_shopping_cart', p='dwd_course_pay', o='order_member', k='dwd_sale_course')},
{_BASKETS},
w AS (SELECT DISTINCT o.uid, o.dn, b.courseid FROM o JOIN b USING (orderid, dt, dn) WHERE o.uid <> 0),
n AS (SELECT dn, courseid, count(*) AS owners FROM w GROUP BY dn, courseid),
s AS (SELECT x.dn, x.courseid, y.courseid AS other, count(*) / sqrt(any_value(n.owners) * any_value(m.owners)) AS similarity
  FROM w x JOIN w y ON x.uid = y.uid AND x.dn = y.dn AND x.courseid <> y.courseid
  JOIN n ON n.dn = x.dn AND n.courseid = x.courseid JOIN n m ON m.dn = y.dn AND m.courseid = y.courseid GROUP BY ALL),
r AS (SELECT w.uid, w.dn, s.other AS courseid, round(sum(s.similarity), 6) AS score
  FROM w JOIN s ON s.dn = w.dn AND s.courseid = w.courseid GROUP BY ALL)
SELECT uid, dn, CAST(row_number() OVER (PARTITION BY uid, dn ORDER BY score DESC, courseid) AS INTEGER) AS place, courseid, score
FROM r WHERE score > 0 AND NOT EXISTS (SELECT 1 FROM w WHERE w.uid = r.uid AND w.dn = r.dn AND w.courseid = r.courseid)
  AND EXISTS (SELECT 1 FROM k WHERE k.dn = r.dn AND k.courseid = r.courseid AND k.dt = (SELECT max(dt) FROM k z WHERE z.dn = r.dn))
QUALIFY place <= 5"""

MEMBER_HISTORY_REPAIR = """WITH v AS (SELECT uid, dn, start_time, end_time, vip_level,
    coalesce(TRY_CAST(paymoney AS DECIMAL(20,4)), 0) AS total FROM member_zipper),
o AS (SELECT *, lead(start_time) OVER (PARTITION BY uid, dn ORDER BY start_time, end_time, total) AS next_start FROM v),
b AS (SELECT *, max(CASE WHEN next_start = start_time OR end_time <> coalesce(next_start, '9999-12-31') THEN 1 ELSE 0 END)
    OVER (PARTITION BY uid, dn) = 1 AS repaired FROM o),
g AS (SELECT uid, dn, start_time, repaired, max(vip_level) AS vip_level,
    arg_max(total, (end_time, total)) AS paymoney FROM b GROUP BY uid, dn, start_time, repaired)
SELECT uid, dn, start_time, coalesce(lead(start_time) OVER (PARTITION BY uid, dn ORDER BY start_time), '9999-12-31') AS end_time,
  paymoney, vip_level, repaired FROM g"""


def landing_day_refresh(landing_day: str = "20260602") -> str:
    facts = ["dwd_member", "dwd_member_regtype", "dwd_pcentermempaymoney", "dwd_qz_member_paper_question", "dwd_course_pay", "dwd_course_shopping_cart"]
    ctes = ",\n".join([*[f"{t} AS ({_landed_rows(t)})" for t in facts], f"sc AS ({detail_sql('dwd_sale_course')})"])
    parts = [
        f"""SELECT '{t}' AS "table", dt, dn, count(*) FILTER (WHERE landed < '{landing_day}') AS rows_before, count(*) AS rows_after
FROM {t} WHERE landed <= '{landing_day}' GROUP BY dt, dn HAVING max(landed) = '{landing_day}'"""
        for t in facts
    ]
    detail = lambda until: f"""SELECT c.dt, c.dn, count(*) AS n FROM (SELECT * FROM dwd_course_shopping_cart WHERE landed {until}) c
  LEFT JOIN sc USING (courseid, dt, dn)
  LEFT JOIN (SELECT * FROM dwd_course_pay WHERE landed {until}) p ON p.orderid = c.orderid AND p.dt = c.dt AND p.dn = c.dn
  GROUP BY c.dt, c.dn"""
    parts.append(f"""SELECT 'dws_salecourse_detail', a.dt, a.dn, coalesce(b.n, 0), a.n
FROM ({detail(f"<= '{landing_day}'")}) a LEFT JOIN ({detail(f"< '{landing_day}'")}) b ON a.dt = b.dt AND a.dn IS NOT DISTINCT FROM b.dn
WHERE a.dt IS NOT NULL AND EXISTS (SELECT 1 FROM (SELECT landed, dt, dn FROM dwd_course_shopping_cart UNION ALL SELECT landed, dt, dn FROM dwd_course_pay) g
  WHERE g.landed = '{landing_day}' AND g.dt = a.dt AND g.dn IS NOT DISTINCT FROM a.dn)""")
    return f"WITH {ctes}\n" + "\nUNION ALL ".join(parts)


def sales_model_build(day: str = DEFAULT_DAY) -> str:
    return f"""SELECT 'dws_salecourse_detail' AS "table", dt, dn, count(*) AS num_rows FROM ({sales_detail(day)}) GROUP BY dt, dn"""


def expected_sql() -> dict[str, str]:
    """Job name -> DuckDB SQL of its result."""
    out = {name: detail_sql(table) for name, table in INGEST_QUERIES.items()}
    out["member_wide"] = member_wide()
    out["member_wide_zero_filled"] = member_wide(zero_filled=True)
    out["member_daily_payment"] = member_daily_payment()
    out["member_history_backfill"] = member_history_backfill()
    out["member_history_asof"] = member_history_asof()
    out["vip_level_changes"] = VIP_LEVEL_CHANGES
    for name, col in [
        ("members_by_reg_url", "appregurl"),
        ("members_by_site", "sitename"),
        ("members_by_reg_source", "regsourcename"),
        ("members_by_ad", "adname"),
        ("members_by_level", "memberlevel"),
        ("members_by_vip_level", "vip_level"),
    ]:
        out[name] = members_by(col)
    out["top3_paying_members"] = top3_paying_members()
    out["site_daily_kpis"] = site_daily_kpis()
    out["member_payment_cohorts"] = member_payment_cohorts()
    for name in ["dim_chapter", "dim_course", "dim_major", "dim_paper", "dim_question"]:
        out[name] = dim(name)
    out["paper_avg_score_time"] = paper_avg_score_time()
    out["paper_score_range"] = paper_score_range()
    out["paper_band_users"] = paper_band_users()
    out["paper_pass_rate"] = paper_pass_rate()
    out["question_error_rate"] = question_error_rate()
    out["paper_top3_users"] = paper_top3_users()
    out["paper_bottom3_users"] = paper_bottom3_users()
    out["question_top3_missed"] = QUESTION_TOP3_MISSED
    out["user_paper_results"] = USER_PAPER_RESULTS
    out["chapter_mastery"] = CHAPTER_MASTERY
    out["question_correct_rate_smoothed"] = QUESTION_CORRECT_RATE_SMOOTHED
    for name in ["sales_detail", "sales_detail_salted", "sales_detail_broadcast", "sales_detail_bucketed"]:
        out[name] = sales_detail()
    out["course_daily_sales"] = course_daily_sales()
    out["unpaid_orders"] = UNPAID_ORDERS
    out["orphan_payments"] = ORPHAN_PAYMENTS
    out["hot_course_detection"] = HOT_COURSE_DETECTION
    out["bad_line_quarantine"] = BAD_LINE_QUARANTINE
    out["duplicate_line_report"] = DUPLICATE_LINE_REPORT
    out["late_arrival_report"] = LATE_ARRIVAL_REPORT
    out["course_conversion"] = course_conversion()
    out["member_retention"] = MEMBER_RETENTION
    out["member_history"] = member_history()
    out["user_paper_detail"] = user_paper_detail()
    out["late_payment_matches"] = LATE_PAYMENT_MATCHES
    out["dimension_gap_report"] = dimension_gap_report()
    out["dimension_history"] = dimension_history()
    out["paper_time_outliers"] = PAPER_TIME_OUTLIERS
    out["mistake_review_list"] = MISTAKE_REVIEW_LIST
    out["courses_bought_together"] = COURSES_BOUGHT_TOGETHER
    out["site_course_funnel"] = SITE_COURSE_FUNNEL
    out["member_activity_profile"] = MEMBER_ACTIVITY_PROFILE
    out["study_sessions"] = STUDY_SESSIONS
    out["shared_wrong_answers"] = SHARED_WRONG_ANSWERS
    out["course_revenue"] = COURSE_REVENUE
    out["course_recommendations"] = COURSE_RECOMMENDATIONS
    out["landing_day_refresh"] = landing_day_refresh()
    out["sales_model_build"] = sales_model_build()
    out["member_history_repair"] = MEMBER_HISTORY_REPAIR
    out.update(job_summaries())
    return out
