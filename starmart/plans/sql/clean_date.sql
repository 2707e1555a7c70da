SELECT DateKey, FullDateAlternateKey::TIMESTAMP AS FullDate, DayNumberOfWeek, EnglishDayNameOfWeek AS DayName,
    DayNumberOfMonth, DayNumberOfYear, WeekNumberOfYear AS WeekNumber, EnglishMonthName AS MonthName,
    MonthNumberOfYear AS MonthNumber, CalendarQuarter AS Quarter, CalendarYear AS Year, CalendarSemester AS Semester,
    FiscalQuarter, FiscalYear, FiscalSemester, AnoMes, AnoTrimestre, Flag_Q4
FROM calendar
