"""One small synthetic raw file per source, with values that can be checked by hand."""

from tests.support import write_tables

USA = """
INSERT INTO `fact_disease` VALUES (1,1,1,8,493,1,2017,100),(2,1,1,14,493,1,2017,20),
(3,1,1,8,498,1,2017,50),(4,1,1,8,426,1,2017,70);
INSERT INTO `fact_disease_risk` VALUES (1,1,1,8,493,108,1,2017,10),(2,1,1,9,493,108,1,2017,2.125),
(3,1,3,25,521,102,1,2017,''),(4,1,1,8,493,108,1,2013,9);
"""
DEU = """
INSERT INTO population VALUES ('DEU','Female','0-49',2017,43000000),('X','FEMALE','50+',2017,4e7);
INSERT INTO dm_lung_cancer_sdr VALUES ('DEU','Female',2017,10),('DEU','Female',2017,25.5),
('DEU','Male',2017,5),('DEU','All',2017,7);
"""
SWE = """
INSERT INTO public.rok (id, year) VALUES (1, 2071), (1, 2017);
INSERT INTO public.disease_data VALUES (1,1,12,1,2,0,3700),(2,1,12,2,2,0,42),(3,1,12,3,2,0,-2);
"""
CHE_TOTAL = """measure_name,metric_name,sex_name,age_name,cause_name,year,val
Deaths,Number,Male,All ages,Cardiovascular diseases,2017,30
Deaths,Number,Male,All ages,Ischemic heart disease,2017,12
Deaths,Number,Female,<5 years,Ischemic heart disease,2017,NA
"""
CHE_ATTRIBUTABLE = """rei_name,measure_name,metric_name,sex_name,age_name,cause_name,year,val
High body-mass index,Deaths,Number,Male,All ages,Ischemic heart disease,2017,4.5
High body-mass index,Deaths,Number,Male,70+ years,Ischemic heart disease,2017,3
"""
DUMPS = {"USA": USA, "DEU": DEU, "SWE": SWE}
EXPORTS = {"total": CHE_TOTAL, "attributable": CHE_ATTRIBUTABLE}


def write_raw_files(data_dir, without=None, **extra_text: str) -> str:
    """Write the raw files as packed tables, appending `extra_text` and omitting source `without`."""
    contents = {
        source: text + extra_text.get(source, "")
        for source, text in {**DUMPS, **EXPORTS}.items()
    }
    return write_tables(
        data_dir,
        dump_files=[
            dict(
                file_id=file_id,
                country_code=code,
                path=code,
                content=contents[code].encode(),
            )
            for file_id, code in enumerate(DUMPS)
            if code != without
        ],
        csv_files=[
            dict(file_id=file_id, export_kind=kind, path=kind, content=contents[kind])
            for file_id, kind in enumerate(EXPORTS)
            if kind != without
        ],
    )
