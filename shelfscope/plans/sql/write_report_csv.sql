-- CSV cannot tell empty text from a missing value.
-- uses: report_tags_monthly
SELECT if(COLUMNS(*)::VARCHAR = '', NULL, COLUMNS(*)) FROM report_tags_monthly
